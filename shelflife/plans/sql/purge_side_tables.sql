SELECT source_table, cutoff_date, n AS rows_deleted, total - n AS rows_retained,
       ((n * 20000 + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5,2) AS percentage,
       bytes_freed, oldest_retained
FROM (SELECT source_table, cutoff_date, count(record_id) AS total,
             count(*) FILTER (record_date < cutoff_date) AS n,
             coalesce(sum(size_bytes) FILTER (record_date < cutoff_date), 0)::BIGINT AS bytes_freed,
             min(record_date) FILTER (record_date >= cutoff_date) AS oldest_retained
      FROM (VALUES ('log', TIMESTAMP '2023-08-01'), ('email_tracking', TIMESTAMP '2023-08-01'),
                   ('api_response', TIMESTAMP '2024-08-01'), ('token', TIMESTAMP '2025-08-01')
           ) t(source_table, cutoff_date)
      LEFT JOIN side_record USING (source_table)
      GROUP BY ALL)
