-- uses: line_bill_pair, every_row
WITH periods AS (
    SELECT table_name, unnest([3, 5, 7]) AS retention_years
    FROM unnest(['invoice_detail', 'subscription_invoice_detail']) t(table_name)
), old AS (
    FROM periods JOIN line_bill_pair USING (table_name)
    WHERE due > '1900-01-01' AND due < make_date(2025 - retention_years, 8, 1)
), counts AS (
    SELECT table_name, retention_years, count(id) AS record_count, count(DISTINCT id) AS n,
           max(id) AS cutoff_id, min(due) AS oldest_due, max(due) AS newest_due,
           (SELECT count(*) FROM every_row r WHERE r.table_name = periods.table_name) AS total
    FROM periods LEFT JOIN old USING (table_name, retention_years) GROUP BY 1, 2
)
SELECT table_name, retention_years, record_count, n AS deletable_lines, cutoff_id,
       oldest_due, newest_due,
       ((n * 20000 + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5,2) AS percentage,
       (SELECT count(*) FROM every_row r
        WHERE r.table_name = c.table_name AND row_id < cutoff_id
          AND NOT EXISTS (FROM old o WHERE o.table_name = c.table_name AND o.id = row_id
                                       AND o.retention_years = c.retention_years)
       ) AS others_under_cutoff
FROM counts c
