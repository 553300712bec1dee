-- Each incident as last reported, if that report has a place and a valid date.
SELECT *
FROM enriched_records
WHERE has_id
QUALIFY seq = max(seq) OVER (PARTITION BY incident_id) AND is_located AND event_time IS NOT NULL
