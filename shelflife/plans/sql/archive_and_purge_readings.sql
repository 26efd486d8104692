-- uses: judged_reading
SELECT year(date_imported)::INTEGER AS import_year, count(*) AS rows_before,
       count(*) FILTER (deletable AND NOT refused) AS rows_archived,
       count(*) FILTER (refused OR NOT deletable) AS rows_retained,
       if(refused, 'REFUSED', 'APPLIED') AS status
FROM (SELECT date_imported, is_old AND NOT billed AS deletable,
             2 * count(*) FILTER (is_old AND NOT billed) OVER () > count(*) OVER () AS refused
      FROM judged_reading)
GROUP BY ALL
