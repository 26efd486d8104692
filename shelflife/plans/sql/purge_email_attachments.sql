SELECT source_table, year(email_date)::INTEGER AS email_year,
       count(*) FILTER (gone) AS rows_deleted, count(*) FILTER (NOT gone) AS rows_retained,
       count(DISTINCT parent_id) FILTER (gone) AS emails_affected,
       coalesce(sum(size_bytes) FILTER (gone), 0)::BIGINT AS bytes_freed
FROM (SELECT a.*, e.record_date AS email_date, coalesce(e.record_date < '2022-08-01', false) AS gone
      FROM side_record a
      LEFT JOIN (FROM side_record WHERE source_table = 'email') e
          ON e.source_table = a.parent_table AND e.record_id = a.parent_id
      WHERE a.source_table IN ('email_attachment', 'email_preview'))
GROUP BY ALL
