-- uses: deletable_reading
SELECT reading_id, guid, logical_unit_id, reading_date, date_imported, reading_value
FROM deletable_reading WHERE date_imported >= '2022-08-01'
