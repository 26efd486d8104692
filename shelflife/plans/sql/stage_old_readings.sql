-- uses: deletable_reading
SELECT reading_id, date_imported, logical_unit_id FROM deletable_reading
