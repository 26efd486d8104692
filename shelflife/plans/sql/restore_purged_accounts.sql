-- uses: stale_account_row, dated_tenant
SELECT r.table_name, r.row_id, r.contact_id, s.record_date, s.body_text, d.amount
FROM stale_account_row r
LEFT JOIN side_record s ON s.source_table = r.table_name AND s.record_id = r.row_id
LEFT JOIN invoice_detail d ON r.table_name = 'invoice_detail' AND d.invoice_detail_id = r.row_id
WHERE r.contact_id IN (
    SELECT contact_id FROM dated_tenant WHERE moved_out IS NULL OR moved_out >= '2018-08-01'
)
