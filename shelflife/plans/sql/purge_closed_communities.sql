-- uses: closed_contact, contact_row, every_row
WITH removed AS (
    SELECT table_name, row_id, contact_id FROM contact_row JOIN closed_contact USING (contact_id)
    WHERE object_type_id = 49 AND coalesce(filed_under, 49) = 49
)
SELECT table_name, count(contact_id) AS rows_deleted,
       count(r.row_id) - count(contact_id) AS rows_retained
FROM unnest(['address', 'phone', 'note', 'bank', 'subscription', 'contact_batch',
             'contact_logical_unit', 'customer_profile', 'contact']) t(table_name)
LEFT JOIN every_row r USING (table_name) LEFT JOIN removed USING (table_name, row_id)
GROUP BY ALL
