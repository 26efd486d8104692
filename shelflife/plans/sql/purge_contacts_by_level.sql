-- uses: closed_contact, contact_row, every_row
WITH owned AS (
    FROM contact_row WHERE coalesce(filed_under, 1) = 1
    UNION ALL SELECT 'tenant', tenant_id, object_id, 1 FROM tenant WHERE object_type_id = 1
), removed AS (FROM owned SEMI JOIN closed_contact USING (contact_id))
SELECT delete_level, table_name, count(contact_id) AS rows_deleted,
       count(r.row_id) - count(contact_id) AS rows_retained
FROM (VALUES (1, 'note'), (1, 'phone'), (1, 'address'), (1, 'email_attachment'),
             (1, 'email_preview'), (2, 'email'), (3, 'tenant'), (4, 'bank'), (4, 'subscription'),
             (4, 'contact_batch'), (4, 'contact_logical_unit'), (4, 'customer_profile'),
             (5, 'contact')) t(delete_level, table_name)
LEFT JOIN every_row r USING (table_name) LEFT JOIN removed USING (table_name, row_id)
GROUP BY ALL
