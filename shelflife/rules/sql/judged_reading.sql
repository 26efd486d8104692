-- Every reading, with whether it is old or recent and whether billing refers to it.
SELECT r.*,
       coalesce(date_imported < '2023-08-01', false) AS is_old,
       coalesce(date_imported >= '2023-08-01', false) AS is_recent,
       EXISTS (FROM sm_usage u WHERE lower(u.guid) = lower(r.guid)) AS billed,
       EXISTS (FROM sm_usage u WHERE u.reading_id = r.reading_id) AS billed_by_id
FROM reading r
