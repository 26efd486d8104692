-- uses: judged_reading
WITH log AS (FROM deletion_log WHERE table_name = 'reading'), zoned AS (
    SELECT reading_id, is_old AND NOT billed AS can_go,
           CASE WHEN EXISTS (FROM log WHERE reading_id BETWEEN batch_start_id AND batch_end_id)
                    THEN 'logged'
                WHEN reading_id <= (SELECT max(batch_end_id) FROM log) THEN 'skipped'
                ELSE 'pending' END AS id_zone
    FROM judged_reading
)
SELECT id_zone, count(reading_id) AS readings, count(*) FILTER (can_go) AS deletable,
       min(reading_id) FILTER (can_go) AS min_deletable_id,
       max(reading_id) FILTER (can_go) AS max_deletable_id,
       id_zone = 'pending' OR deletable = 0 AS passed
FROM unnest(['logged', 'skipped', 'pending']) t(id_zone) LEFT JOIN zoned USING (id_zone)
GROUP BY id_zone
