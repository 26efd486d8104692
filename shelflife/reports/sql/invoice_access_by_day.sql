SELECT record_date::DATE AS access_date, count(*) AS access_count,
       count(DISTINCT object_id) AS unique_users
FROM side_record
WHERE source_table = 'audit_log' AND lower(body_text) = 'invoice_detail'
  AND record_date >= '2025-07-02'
GROUP BY ALL
