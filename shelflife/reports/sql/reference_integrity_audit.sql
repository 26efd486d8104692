-- uses: every_row
WITH links (child_table, link_column, link) AS (
    SELECT 'sm_usage', 'reading_id', reading_id FROM sm_usage
    UNION ALL SELECT 'reading', 'logical_unit_id', logical_unit_id FROM reading
    UNION ALL SELECT 'community_logical_unit', 'logical_unit_parent_id', logical_unit_parent_id
              FROM community_logical_unit
    UNION ALL SELECT 'tenant', 'contact_id', contact_id FROM tenant
    UNION ALL SELECT 'invoice_detail', 'invoice_id', invoice_id FROM invoice_detail
    UNION ALL SELECT 'sm_bill', 'invoice_id', invoice_id FROM sm_bill
    UNION ALL SELECT 'sm_bill', 'tenant_id', tenant_id FROM sm_bill
    UNION ALL SELECT 'subscription_invoice_detail', 'invoice_detail_id', invoice_detail_id
              FROM subscription_invoice_detail
    UNION ALL SELECT source_table, 'contact_id', contact_id FROM side_record
    UNION ALL SELECT source_table, 'parent_id', parent_id FROM side_record
)
SELECT child_table, link_column, parent_table, count(links.child_table) AS child_rows,
       count(links.child_table) - count(link) AS null_links, count(row_id) AS linked_rows,
       count(link) - count(row_id) AS orphaned_rows,
       count(DISTINCT link) FILTER (row_id IS NULL) AS missing_parents
FROM (VALUES ('sm_usage', 'reading_id', 'reading'),
             ('reading', 'logical_unit_id', 'community_logical_unit'),
             ('community_logical_unit', 'logical_unit_parent_id', 'community_logical_unit'),
             ('tenant', 'contact_id', 'contact'), ('subscription', 'contact_id', 'contact'),
             ('bank', 'contact_id', 'contact'), ('contact_batch', 'contact_id', 'contact'),
             ('invoice_detail', 'invoice_id', 'invoice'), ('sm_bill', 'invoice_id', 'invoice'),
             ('sm_bill', 'tenant_id', 'tenant'),
             ('subscription_invoice_detail', 'invoice_detail_id', 'invoice_detail'),
             ('email_attachment', 'parent_id', 'email'), ('email_preview', 'parent_id', 'email'),
             ('contact_batch', 'parent_id', 'batch'), ('batch_detail', 'parent_id', 'batch'),
             ('invoice', 'parent_id', 'journal_entry')) e(child_table, link_column, parent_table)
LEFT JOIN links USING (child_table, link_column)
LEFT JOIN every_row ON table_name = parent_table AND row_id = link
GROUP BY ALL
