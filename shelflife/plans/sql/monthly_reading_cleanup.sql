-- uses: judged_reading
WITH runs AS (
    SELECT make_date(2025, m, 1) AS run_date, make_date(2023, m, 1) AS cutoff_date
    FROM range(5, 9) t(m)
), removed AS (
    SELECT reading_id, billed, min(run_date) AS removed_on
    FROM judged_reading r JOIN runs ON date_imported < cutoff_date
    WHERE NOT EXISTS (FROM sm_usage u WHERE lower(u.guid) = lower(r.guid)
                                        AND (created_on IS NULL OR created_on < run_date))
    GROUP BY ALL
)
SELECT run_date, cutoff_date,
       (SELECT count(*) FROM removed WHERE removed_on = run_date) AS records_deleted,
       (SELECT count(*) FROM reading) - (SELECT count(*) FROM removed WHERE removed_on <= run_date)
           AS records_retained,
       (SELECT count(*) FROM removed WHERE removed_on = run_date AND billed) AS billed_later
FROM runs
