WITH days AS (
    SELECT date_imported::DATE AS import_day, count(*) AS readings,
           min(reading_id) AS lowest, max(reading_id) AS highest
    FROM reading WHERE date_imported IS NOT NULL GROUP BY ALL
)
SELECT *, last_old_id IS NULL OR last_old_id < first_recent_id AS ids_in_order
FROM (SELECT import_day, readings,
             (SELECT min(lowest) FROM days o WHERE o.import_day >= d.import_day) AS first_recent_id,
             (SELECT max(highest) FROM days o WHERE o.import_day < d.import_day) AS last_old_id
      FROM days d)
