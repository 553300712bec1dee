-- What upserting each result topic by key leaves behind.
SELECT topic, msg_key AS id, arg_max(payload, seq) AS payload, arg_min(received_at, seq) AS first_seen
FROM judged_envelopes
WHERE reason IS NULL
GROUP BY ALL
