SELECT
    topic, seq, msg_key, total_crimes,
    lag(seq) OVER updates AS previous_seq,
    lag(total_crimes) OVER updates AS previous_total
FROM (
    SELECT
        *,
        (payload ->> 'total_crimes')::BIGINT AS total_crimes,
        CASE topic WHEN 'alert' THEN payload ->> 'window_start' ELSE '' END AS window_text
    FROM judged_envelopes
    WHERE reason IS NULL
)
WINDOW updates AS (PARTITION BY topic, msg_key ORDER BY seq)
QUALIFY window_text < lag(window_text) OVER updates
    OR (window_text = lag(window_text) OVER updates AND total_crimes < previous_total)
