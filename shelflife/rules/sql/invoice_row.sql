-- The invoices older than seven years and all that hangs on them, with whether a hold saves them.
WITH aged AS (
    SELECT record_id AS invoice_id,
           EXISTS (FROM side_record h WHERE h.source_table = 'invoice_legal_hold'
                                        AND h.parent_id = i.record_id) AS held
    FROM side_record i WHERE source_table = 'invoice' AND record_date < '2018-08-01'
), child AS (
    SELECT source_table AS table_name, record_id AS row_id, held
    FROM side_record JOIN aged ON object_id = invoice_id
    WHERE source_table IN ('address', 'email') AND object_type_id = 71
    UNION ALL
    SELECT 'invoice_detail', invoice_detail_id, held
    FROM invoice_detail JOIN aged USING (invoice_id)
    UNION ALL SELECT 'sm_bill', sm_bill_id, held FROM sm_bill JOIN aged USING (invoice_id)
)
FROM child
UNION ALL SELECT 'invoice', invoice_id, held FROM aged
UNION ALL
SELECT 'subscription_invoice_detail', subscription_invoice_detail_id, held
FROM subscription_invoice_detail
JOIN child ON table_name = 'invoice_detail' AND row_id = invoice_detail_id
UNION ALL
SELECT source_table, record_id, held
FROM side_record JOIN child ON table_name = parent_table AND row_id = parent_id
WHERE parent_table = 'email'
      AND source_table IN ('email_attachment', 'email_preview', 'email_tracking')
   OR parent_table = 'sm_bill' AND source_table = 'sm_bill_note'
