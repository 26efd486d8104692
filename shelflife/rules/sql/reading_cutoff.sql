SELECT min(reading_id) AS cutoff FROM reading WHERE date_imported >= '2023-08-01'
