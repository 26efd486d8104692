-- uses: judged_reading, reading_cutoff
SELECT start AS batch_start_id, least(start + 999, cutoff) AS batch_end_id,
       count(*) FILTER (is_old AND NOT billed) AS records_deleted
FROM (SELECT *, (reading_id - 1) // 1000 * 1000 + 1 AS start FROM judged_reading)
JOIN reading_cutoff ON reading_id BETWEEN 1 AND cutoff
GROUP BY ALL
