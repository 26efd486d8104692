SELECT object_id AS contact_id, source_table, record_date
FROM side_record
WHERE record_date >= '2018-08-01'
  AND (source_table IN ('invoice', 'journal_entry', 'email') AND object_type_id = 1
       OR source_table = 'note' AND object_type_id = 94)
