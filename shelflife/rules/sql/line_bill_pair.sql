-- Each invoice line and subscription line with each bill of its invoice.
-- uses: invoice, dated_bill
SELECT 'invoice_detail' AS table_name, invoice_detail_id AS id, sm_bill_id, payment_due_date, due
FROM invoice_detail JOIN invoice USING (invoice_id) JOIN dated_bill USING (invoice_id)
UNION ALL
SELECT 'subscription_invoice_detail', subscription_invoice_detail_id,
       sm_bill_id, payment_due_date, due
FROM subscription_invoice_detail s
JOIN invoice_detail d ON d.invoice_detail_id = s.invoice_detail_id
JOIN invoice i ON i.invoice_id = d.invoice_id
JOIN dated_bill b ON b.invoice_id = d.invoice_id
