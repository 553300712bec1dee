-- The archived records that rollups and alerts count.
SELECT * FROM enriched_records WHERE district IS NOT NULL AND event_time IS NOT NULL
