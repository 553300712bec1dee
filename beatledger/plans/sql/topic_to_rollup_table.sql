SELECT
    id, year_month, primary_description, district,
    total_crimes::INTEGER AS total_crimes,
    arrest_count::INTEGER AS arrest_count,
    domestic_count::INTEGER AS domestic_count,
    fbi_index_count::INTEGER AS fbi_index_count,
    arg_min(progress.first_received, progress.first_seq) OVER (PARTITION BY id) AS created_at
FROM live_rollups
QUALIFY progress.last_seq = max(progress.last_seq) OVER (PARTITION BY id)
