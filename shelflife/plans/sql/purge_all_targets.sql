-- uses: executed_row
SELECT phase, table_name, count(*) AS rows_deleted FROM executed_row GROUP BY ALL
