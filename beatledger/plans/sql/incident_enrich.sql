SELECT seq, district, iucr, event_time, event_month AS year_month, primary_description, secondary_description, is_index
FROM enriched_records
