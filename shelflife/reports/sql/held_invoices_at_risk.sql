-- uses: invoice, dated_bill, dated_line, account_row, inactive_contact, stale_account
WITH hold AS (
    SELECT parent_id AS invoice_id, count(*) AS holds FROM side_record
    WHERE source_table = 'invoice_legal_hold' GROUP BY 1
), due_long_ago AS (
    SELECT invoice_id FROM invoice JOIN dated_bill USING (invoice_id) GROUP BY 1
    HAVING count(*) = count(*) FILTER (due >= '1990-01-01' AND due < '2020-08-01')
), lost(purge_name, invoice_detail_id) AS (
    SELECT 'purge_lines_by_due_date', invoice_detail_id
    FROM invoice_detail SEMI JOIN due_long_ago USING (invoice_id)
    UNION ALL
    SELECT 'tier_invoice_lines', invoice_detail_id FROM dated_line WHERE line_date < '2018-08-01'
    UNION ALL
    SELECT 'purge_inactive_accounts', row_id
    FROM account_row SEMI JOIN inactive_contact USING (contact_id)
    WHERE table_name = 'invoice_detail'
    UNION ALL
    SELECT 'purge_staged_accounts', row_id
    FROM account_row SEMI JOIN stale_account USING (contact_id) WHERE table_name = 'invoice_detail'
)
SELECT purge_name, invoice_id, holds, line_count, count(*) AS lines_at_risk,
       sum(amount)::DECIMAL(22,2) AS amount_at_risk
FROM lost JOIN invoice_detail USING (invoice_detail_id) JOIN hold USING (invoice_id)
JOIN (SELECT invoice_id, count(*) AS line_count FROM invoice_detail GROUP BY 1) USING (invoice_id)
GROUP BY ALL
