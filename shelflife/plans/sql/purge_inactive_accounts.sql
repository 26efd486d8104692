-- uses: inactive_contact, account_row, every_row
WITH removed AS (FROM account_row SEMI JOIN inactive_contact USING (contact_id))
SELECT delete_order, table_name, count(contact_id) AS rows_deleted,
       count(r.row_id) - count(contact_id) AS rows_retained
FROM (VALUES (1, 'email_attachment'), (2, 'email'), (3, 'invoice_detail'), (4, 'invoice'),
             (5, 'address'), (6, 'phone'), (7, 'tenant'), (8, 'contact')
     ) t(delete_order, table_name)
LEFT JOIN every_row r USING (table_name) LEFT JOIN removed USING (table_name, row_id)
GROUP BY ALL
