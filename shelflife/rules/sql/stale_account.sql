-- uses: dated_tenant
SELECT contact_id, last_activity_date FROM (
    SELECT contact_id, greatest(
        last_move_out,
        (SELECT max(j.record_date) FROM side_record i
         JOIN side_record j ON j.source_table = i.parent_table AND j.record_id = i.parent_id
         WHERE i.source_table = 'invoice' AND j.source_table = 'journal_entry'
           AND i.object_type_id = 1 AND i.object_id = t.contact_id),
        (SELECT max(record_date) FROM side_record n
         WHERE source_table = 'note' AND object_type_id = 94 AND object_id = t.contact_id)
    ) AS last_activity_date
    FROM (SELECT contact_id, max(moved_out) AS last_move_out FROM dated_tenant
          WHERE moved_out < '2025-08-01' AND contact_id IS NOT NULL GROUP BY 1) t
) WHERE last_activity_date < '2018-08-01'
