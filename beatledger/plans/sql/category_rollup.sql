SELECT * FROM archive_rollups
