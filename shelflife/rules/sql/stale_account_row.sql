-- uses: stale_account, account_row
WITH owned AS (
    FROM account_row
    UNION ALL
    SELECT source_table, record_id, object_id FROM side_record
    WHERE source_table IN ('tender', 'journal_entry', 'note') AND object_type_id = 1
    UNION ALL
    SELECT d.source_table, d.record_id, t.object_id FROM side_record d
    JOIN side_record t ON t.source_table = d.parent_table AND t.record_id = d.parent_id
    WHERE d.source_table = 'tender_detail' AND t.source_table = 'tender' AND t.object_type_id = 1
    UNION ALL SELECT 'sm_bill', sm_bill_id, contact_id FROM sm_bill JOIN tenant USING (tenant_id)
    UNION ALL
    SELECT source_table, record_id, t.contact_id FROM side_record
    JOIN sm_bill ON parent_table = 'sm_bill' AND sm_bill_id = parent_id
    JOIN tenant t USING (tenant_id)
    WHERE source_table = 'sm_bill_note'
)
FROM owned SEMI JOIN stale_account USING (contact_id)
