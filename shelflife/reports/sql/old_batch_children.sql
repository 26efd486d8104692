SELECT b.record_id AS batch_id, b.record_date AS created_date, b.body_text AS batch_type,
       count(*) FILTER (c.source_table = 'contact_batch') AS contact_count,
       count(*) FILTER (c.source_table = 'batch_detail') AS detail_count
FROM side_record b LEFT JOIN side_record c ON c.parent_table = 'batch' AND c.parent_id = b.record_id
WHERE b.source_table = 'batch' AND b.record_date < '2018-08-01' GROUP BY ALL
