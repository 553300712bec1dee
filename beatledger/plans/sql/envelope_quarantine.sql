SELECT topic, seq, msg_key, reason FROM judged_envelopes WHERE reason IS NOT NULL
