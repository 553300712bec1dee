SELECT * EXCLUDE (progress) FROM live_rollups WHERE progress.is_closed
