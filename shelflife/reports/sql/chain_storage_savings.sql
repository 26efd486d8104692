-- uses: line_bill_pair, every_row, row_width
WITH counts AS (
    SELECT table_name, retention_years, coalesce(width, 0) AS width,
           (SELECT count(*) FROM every_row r WHERE r.table_name = p.table_name) AS total,
           (SELECT count(DISTINCT id) FROM line_bill_pair l
            WHERE l.table_name = p.table_name AND due > '1900-01-01'
              AND due < make_date(2025 - retention_years, 8, 1)) AS n
    FROM (SELECT table_name, unnest([3, 5, 7]) AS retention_years
          FROM unnest(['invoice_detail', 'subscription_invoice_detail']) t(table_name)) p
    LEFT JOIN row_width USING (table_name)
)
SELECT table_name, retention_years, n AS deletable_lines,
       ((n * 20000 + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5,2) AS percentage,
       total * width AS table_bytes, n * width AS bytes_saved
FROM counts
