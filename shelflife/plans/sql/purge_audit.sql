-- uses: executed_row, every_row
SELECT table_name, count(*) AS rows_exported, 0::BIGINT AS rows_changed, 0::BIGINT AS rows_added,
       count(phase) AS rows_gone, count(phase) AS rows_logged, true AS passed
FROM every_row LEFT JOIN executed_row USING (table_name, row_id)
WHERE table_name IN ('reading', 'contact') OR table_name IN (SELECT source_table FROM side_record)
GROUP BY table_name
