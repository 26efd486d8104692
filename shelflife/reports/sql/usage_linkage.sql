-- uses: judged_reading
SELECT 'reading_to_sm_usage' AS relationship, count(DISTINCT reading_id) AS readings,
       count(*) AS usage_rows, min(reading_id) AS min_reading_id, max(reading_id) AS max_reading_id
FROM reading JOIN sm_usage USING (reading_id)
UNION ALL
SELECT 'reading_without_usage', count(*), 0, min(reading_id), max(reading_id)
FROM judged_reading WHERE NOT billed_by_id
UNION ALL
SELECT 'usage_without_reading', 0, count(*), NULL, NULL
FROM sm_usage ANTI JOIN reading USING (reading_id)
