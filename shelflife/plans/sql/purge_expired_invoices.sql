-- uses: invoice_row, every_row
SELECT table_name, count(*) FILTER (NOT held) AS rows_deleted,
       count(r.row_id) - count(*) FILTER (NOT held) AS rows_retained,
       count(*) FILTER (held) AS rows_held
FROM unnest(['invoice', 'address', 'email', 'invoice_detail', 'sm_bill', 'email_attachment',
             'subscription_invoice_detail', 'email_preview', 'email_tracking', 'sm_bill_note']
     ) t(table_name)
LEFT JOIN every_row r USING (table_name) LEFT JOIN invoice_row USING (table_name, row_id)
GROUP BY ALL
