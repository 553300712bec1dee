SELECT * EXCLUDE (last_place, fits)
FROM export_results
QUALIFY window_start = max(window_start) OVER (PARTITION BY table_name, id)
