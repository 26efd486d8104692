-- uses: code_name
SELECT r.table_name, object_type_id, name AS object_type, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id
FROM (SELECT source_table AS table_name, record_id AS id, object_type_id FROM side_record
      WHERE source_table IN ('email', 'address', 'phone', 'note')
      UNION ALL SELECT 'contact', contact_id, object_type_id FROM contact
      UNION ALL SELECT 'tenant', tenant_id, object_type_id FROM tenant
      UNION ALL SELECT 'invoice_detail', invoice_detail_id, object_type_id FROM invoice_detail) r
JOIN code_name c
    ON code = object_type_id AND c.table_name = 'object' AND column_name = 'object_type_id'
GROUP BY ALL
