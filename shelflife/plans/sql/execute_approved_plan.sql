-- uses: planned_row, dry_run_plan
WITH ranked AS (
    SELECT step, table_name, row_id, total_rows, coalesce(configured, batch_size) AS size,
           row_number() OVER (PARTITION BY table_name ORDER BY row_id) AS place
    FROM planned_row JOIN dry_run_plan USING (table_name)
    JOIN (VALUES (1, 'reading', 1000), (2, 'email_attachment', 1000), (3, 'email', 5000),
                 (4, 'invoice_detail', 1000), (5, 'invoice', NULL), (6, 'address', 1000),
                 (7, 'phone', 10000), (8, 'tenant', 5000), (9, 'contact', 5000)
         ) t(step, table_name, configured) USING (table_name)
    WHERE may_execute
)
SELECT row_number() OVER (ORDER BY step, min(row_id)) AS batch_number, table_name,
       size AS batch_size, min(row_id) AS batch_start_id, max(row_id) AS batch_end_id,
       count(*) AS records_deleted, total_rows - max(place) AS rows_left
FROM ranked GROUP BY step, table_name, size, total_rows, (place - 1) // size
