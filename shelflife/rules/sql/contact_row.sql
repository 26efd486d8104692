-- A contact's own row, details, mail and direct links, with the type each is filed under, if any.
SELECT 'contact' AS table_name, contact_id AS row_id, contact_id, NULL::INTEGER AS filed_under
FROM contact
UNION ALL
SELECT source_table, record_id, contact_id, NULL FROM side_record
WHERE source_table IN ('bank', 'subscription', 'contact_batch', 'contact_logical_unit',
                       'customer_profile')
UNION ALL
SELECT source_table, record_id, object_id, object_type_id FROM side_record
WHERE source_table IN ('email', 'address', 'phone', 'note') AND object_type_id IS NOT NULL
UNION ALL
SELECT a.source_table, a.record_id, e.object_id, e.object_type_id FROM side_record a
JOIN side_record e ON e.source_table = a.parent_table AND e.record_id = a.parent_id
WHERE a.source_table IN ('email_attachment', 'email_preview')
  AND e.source_table = 'email' AND e.object_type_id IS NOT NULL
