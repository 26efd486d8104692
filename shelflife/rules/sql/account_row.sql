-- The rows of the eight account tables, each with the contact that owns it.
SELECT 'contact' AS table_name, contact_id AS row_id, contact_id FROM contact
UNION ALL SELECT 'tenant', tenant_id, contact_id FROM tenant
UNION ALL
SELECT source_table, record_id, object_id FROM side_record
WHERE source_table IN ('email', 'invoice', 'address', 'phone') AND object_type_id = 1
UNION ALL
SELECT a.source_table, a.record_id, e.object_id FROM side_record a
JOIN side_record e ON e.source_table = a.parent_table AND e.record_id = a.parent_id
WHERE a.source_table = 'email_attachment' AND e.source_table = 'email' AND e.object_type_id = 1
UNION ALL
SELECT 'invoice_detail', invoice_detail_id, i.object_id FROM invoice_detail d
JOIN side_record i ON i.record_id = d.invoice_id
WHERE i.source_table = 'invoice' AND i.object_type_id = 1
