-- uses: planned_row, every_row
WITH counts AS (
    SELECT name AS table_name,
           (SELECT count(*) FROM every_row WHERE table_name = name) AS total_rows,
           (SELECT count(*) FROM planned_row WHERE table_name = name) AS rows_to_delete
    FROM unnest(['reading', 'email_attachment', 'email', 'invoice_detail', 'invoice', 'address',
                 'phone', 'tenant', 'contact']) t(name)
)
SELECT *,
       CASE WHEN total_rows > 1e8 THEN 1000 WHEN total_rows < 1e6 THEN 10000 ELSE 5000 END
           AS batch_size,
       rows_to_delete * 10 > total_rows AS over_10_percent,
       rows_to_delete * 2 > total_rows AS over_50_percent,
       bool_and(rows_to_delete * 2 <= total_rows) OVER () AS may_execute
FROM counts
