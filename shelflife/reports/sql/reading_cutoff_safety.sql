-- uses: judged_reading
WITH rules AS (
    SELECT 'first_recent' AS cutoff_rule, min(reading_id) AS cutoff_id, min(reading_id) - 1 AS top
    FROM judged_reading WHERE is_recent
    UNION ALL
    SELECT 'last_old', max(reading_id), max(reading_id) FROM judged_reading WHERE is_old
), counts AS (
    SELECT cutoff_rule, cutoff_id, count(reading_id) AS total,
           count(*) FILTER (reading_id <= top) AS rows_covered,
           count(*) FILTER (is_old AND NOT billed) AS deletable,
           count(*) FILTER (reading_id <= top AND is_old AND NOT billed) AS n,
           count(*) FILTER (reading_id <= top AND is_recent AND NOT billed) AS recent_under_cutoff,
           count(*) FILTER (reading_id <= top AND date_imported IS NULL) AS undated_covered
    FROM rules LEFT JOIN judged_reading ON true GROUP BY ALL
)
SELECT cutoff_rule, cutoff_id, rows_covered, n AS deletable_covered,
       deletable - n AS deletable_missed, recent_under_cutoff, undated_covered,
       ((n * 20000 + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5,2) AS percentage,
       if(recent_under_cutoff = 0, 'SAFE', 'DANGER') AS safety_status
FROM counts
