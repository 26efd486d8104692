-- uses: judged_reading
SELECT *, (sum(readings_due) OVER (ORDER BY run_date))::BIGINT AS cumulative_due
FROM (SELECT greatest(DATE '2025-08-01', (last_day(date_imported) + 1 + INTERVAL 2 YEAR)::DATE)
                 AS run_date,
             count(*) AS readings_due, max(reading_id) AS max_reading_id,
             count(DISTINCT logical_unit_id) AS units
      FROM judged_reading WHERE NOT billed AND date_imported IS NOT NULL GROUP BY ALL)
