-- uses: stale_account_row, every_row
SELECT step_number, table_name, count(contact_id) AS rows_deleted,
       count(r.row_id) - count(contact_id) AS rows_retained
FROM (VALUES (1, 'email'), (1, 'email_attachment'), (2, 'tender'), (2, 'tender_detail'),
             (3, 'invoice'), (3, 'invoice_detail'), (4, 'journal_entry'), (5, 'sm_bill'),
             (5, 'sm_bill_note'), (6, 'phone'), (6, 'address'), (6, 'note'), (7, 'tenant'),
             (8, 'contact')) t(step_number, table_name)
LEFT JOIN every_row r USING (table_name) LEFT JOIN stale_account_row USING (table_name, row_id)
GROUP BY ALL
