-- Tenancies with their move-out as a time, null unless the text names one exactly.
SELECT *,
       CASE WHEN regexp_full_match(to_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND to_date NOT LIKE '0000%'
            THEN try_cast(to_date AS TIMESTAMP) END AS moved_out
FROM tenant
