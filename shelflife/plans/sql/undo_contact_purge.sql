-- uses: executed_row, every_row
SELECT table_name, count(phase) AS rows_removed,
       count(*) FILTER (phase <> 'readings') AS rows_restored,
       count(*) FILTER (phase IS DISTINCT FROM 'readings') AS rows_live
FROM every_row LEFT JOIN executed_row USING (table_name, row_id)
GROUP BY table_name
HAVING count(phase) > 0
