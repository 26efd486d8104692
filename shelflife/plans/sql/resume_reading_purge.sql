-- uses: deletable_reading, reading_cutoff
WITH logged AS (
    SELECT coalesce(max(batch_end_id), 0) AS p, coalesce(sum(records_deleted), 0) AS earlier,
           (FROM reading_cutoff) AS cutoff
    FROM deletion_log WHERE table_name = 'reading'
), ranges AS (
    SELECT p + 1 + (reading_id - p - 1) // 10000 * 10000 AS start, cutoff, earlier, count(*) AS n
    FROM deletable_reading JOIN logged ON reading_id > p AND reading_id <= cutoff
    GROUP BY ALL
)
SELECT start AS batch_start_id, least(start + 9999, cutoff) AS batch_end_id, n AS records_deleted,
       (earlier + sum(n) OVER (ORDER BY start))::BIGINT AS total_deleted
FROM ranges
