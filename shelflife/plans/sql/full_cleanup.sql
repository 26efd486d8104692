-- uses: executed_row, every_row
WITH planned AS (
    SELECT table_name, count(phase) AS chosen, count(r.row_id) AS size,
           bool_or(2 * count(phase) > count(r.row_id)) OVER () AS refused
    FROM unnest(['reading', 'email_attachment', 'email_preview', 'email', 'address', 'phone',
                 'note', 'bank', 'subscription', 'contact_batch', 'contact_logical_unit',
                 'customer_profile', 'contact']) t(table_name)
    LEFT JOIN every_row r USING (table_name)
    LEFT JOIN executed_row USING (table_name, row_id)
    GROUP BY table_name
)
SELECT table_name, if(refused, 0, chosen) AS rows_deleted,
       if(refused, size, size - chosen) AS rows_retained,
       if(refused, 'REFUSED', 'APPLIED') AS status
FROM planned
