-- The id of every row, with each kind of side record as a table of its own.
SELECT source_table AS table_name, record_id AS row_id FROM side_record
UNION ALL SELECT 'reading', reading_id FROM reading
UNION ALL SELECT 'sm_usage', sm_usage_id FROM sm_usage
UNION ALL SELECT 'contact', contact_id FROM contact
UNION ALL SELECT 'tenant', tenant_id FROM tenant
UNION ALL SELECT 'community_logical_unit', logical_unit_id FROM community_logical_unit
UNION ALL SELECT 'invoice_detail', invoice_detail_id FROM invoice_detail
UNION ALL SELECT 'sm_bill', sm_bill_id FROM sm_bill
UNION ALL SELECT 'deletion_log', log_id FROM deletion_log
UNION ALL SELECT 'subscription_invoice_detail', subscription_invoice_detail_id
          FROM subscription_invoice_detail
UNION ALL SELECT 'subscription_invoice_detail_1', subscription_invoice_detail_id
          FROM subscription_invoice_detail_1
