-- uses: deletable_reading
SELECT logical_unit_id, count(*) AS deletable_readings, min(reading_id) AS min_reading_id,
       max(reading_id) AS max_reading_id, min(date_imported) AS oldest_import
FROM deletable_reading GROUP BY ALL
