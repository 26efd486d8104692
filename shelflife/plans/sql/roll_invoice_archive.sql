-- uses: dated_line
WITH RECURSIVE run(run_number, live_from, archive_from) AS (
    VALUES (1, DATE '2022-09-01', DATE '2018-09-01'), (2, DATE '2023-08-01', DATE '2019-08-01'),
           (3, DATE '2023-08-01', DATE '2023-08-01')
), line AS (
    SELECT line_date, coalesce(invoice_id IN (
        SELECT parent_id FROM side_record WHERE source_table = 'invoice_legal_hold'
    ), false) AS held
    FROM dated_line WHERE line_date IS NULL OR line_date >= '2018-08-01'
), state(run_number, applied, live_from, archive_from) AS (
    -- The horizons of the last run that was applied say where every line is.
    SELECT 0, true, DATE '2022-08-01', DATE '2018-08-01'
    UNION ALL
    SELECT r.run_number, allowed, if(allowed, r.live_from, s.live_from),
           if(allowed, r.archive_from, s.archive_from)
    FROM state s JOIN run r ON r.run_number = s.run_number + 1, LATERAL (
        SELECT 2 * count(*) FILTER (NOT held AND line_date < r.archive_from)
               <= count(*) FILTER (line_date < s.live_from) AS allowed
        FROM line WHERE held OR line_date >= s.archive_from
    )
)
SELECT r.run_number, year(line_date)::INTEGER AS line_year,
       count(*) FILTER (line_date >= old.live_from AND line_date < new.live_from) AS lines_moved,
       count(*) FILTER (NOT held AND line_date < new.archive_from) AS lines_deleted,
       count(*) FILTER (held AND line_date < r.archive_from) AS lines_held,
       count(*) FILTER (line_date IS NULL OR line_date >= new.live_from) AS live_lines,
       count(*) FILTER (line_date < new.live_from AND (held OR line_date >= new.archive_from))
           AS archived_lines,
       if(new.applied, 'APPLIED', 'REFUSED') AS status
FROM run r
JOIN state new ON new.run_number = r.run_number
JOIN state old ON old.run_number = r.run_number - 1
JOIN line ON held OR line_date IS NULL OR line_date >= old.archive_from
GROUP BY ALL
