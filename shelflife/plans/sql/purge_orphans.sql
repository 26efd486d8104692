WITH orphan AS (
    SELECT source_table, record_id,
           if(object_id IS NULL, 'no_owner_id', 'missing_contact') AS reason
    FROM side_record s
    WHERE source_table IN ('email', 'address', 'phone', 'note') AND object_type_id = 1
      AND NOT EXISTS (FROM contact c WHERE c.contact_id = s.object_id)
)
FROM orphan
UNION ALL
SELECT s.source_table, s.record_id, 'orphaned_email' FROM side_record s
JOIN orphan o ON o.source_table = s.parent_table AND o.record_id = s.parent_id
WHERE s.source_table IN ('email_attachment', 'email_preview') AND o.source_table = 'email'
