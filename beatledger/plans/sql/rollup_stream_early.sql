SELECT * EXCLUDE (progress) FROM live_rollups
