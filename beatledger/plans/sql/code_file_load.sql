SELECT * EXCLUDE (edition) FROM cleaned_codes WHERE edition = 'revised'
