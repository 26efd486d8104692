SELECT table_name,
       string_agg(column_name, ',' ORDER BY column_name) FILTER (ends_with(column_name, '_id'))
           AS id_columns,
       count(referenced_table_name) AS declared_keys
FROM data_dictionary GROUP BY 1
HAVING count(*) FILTER (column_name IN ('object_id', 'object_type_id')) = 2
