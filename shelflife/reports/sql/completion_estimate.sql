-- uses: deletable_reading, reading_cutoff
WITH log AS (FROM deletion_log WHERE table_name = 'reading')
SELECT *, remaining_records / nullif(avg_per_batch, 0) * avg_seconds_per_batch AS estimated_seconds
FROM (SELECT count(*) AS recent_batches, avg(records_deleted) AS avg_per_batch,
             avg(gap) / 1e6 AS avg_seconds_per_batch,
             (SELECT count(*) FROM deletable_reading
              WHERE reading_id > (SELECT coalesce(max(batch_end_id), 0) FROM log)
                AND reading_id < (FROM reading_cutoff)) AS remaining_records
      FROM (SELECT records_deleted,
                   epoch_us(deleted_at) - epoch_us(lag(deleted_at) OVER (ORDER BY deleted_at))
                       AS gap
            FROM log WHERE deleted_at >= '2025-07-31 23:00:00'))
