SELECT object_id AS contact_id, count(*) AS activity_count, max(record_date) AS last_activity,
       first(source_table ORDER BY record_date DESC, source_table) AS last_source,
       max(record_date) + INTERVAL 7 YEAR AS retain_until
FROM side_record
WHERE object_id IS NOT NULL AND record_date IS NOT NULL
  AND (source_table IN ('invoice', 'journal_entry', 'email') AND object_type_id = 1
       OR source_table = 'note' AND object_type_id = 94)
GROUP BY object_id
