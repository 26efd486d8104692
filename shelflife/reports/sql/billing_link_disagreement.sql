-- uses: judged_reading
SELECT reading_id, if(is_old AND NOT billed, 'guid_rule', 'id_rule') AS deleted_by,
       is_old <> read_long_ago AS dates_disagree, billed <> billed_by_id AS links_disagree
FROM (SELECT *, coalesce(reading_date < '2023-08-01', false) AS read_long_ago FROM judged_reading)
WHERE (is_old AND NOT billed) <> (read_long_ago AND NOT billed_by_id)
