-- uses: every_row
SELECT child_table, object_type_id, parent_table, count(*) AS child_rows,
       count(*) - count(object_id) AS null_links, count(row_id) AS linked_rows,
       count(object_id) - count(row_id) AS orphaned_rows,
       count(DISTINCT object_id) FILTER (row_id IS NULL) AS missing_parents
FROM (SELECT source_table AS child_table, object_type_id, object_id FROM side_record
      UNION ALL SELECT 'tenant', object_type_id, object_id FROM tenant
      UNION ALL SELECT 'invoice_detail', object_type_id, object_id FROM invoice_detail)
JOIN (VALUES (1, 'contact'), (2, 'contact'), (5, 'contact'), (41, 'community_logical_unit'),
             (49, 'contact'), (71, 'invoice'), (94, 'contact'), (110, 'contact')
     ) t(object_type_id, parent_table) USING (object_type_id)
LEFT JOIN every_row ON table_name = parent_table AND row_id = object_id
GROUP BY ALL
