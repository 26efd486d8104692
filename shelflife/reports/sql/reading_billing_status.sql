SELECT reading_id, reading_date,
       if(count(sm_usage_id) > 0, 'USED_FOR_BILLING', 'SAFE_TO_DELETE') AS billing_status,
       count(sm_usage_id) AS usage_rows, min(sm_usage_id) AS sm_usage_id
FROM reading LEFT JOIN sm_usage USING (reading_id)
WHERE reading_date < '2023-08-01' GROUP BY 1, 2
