-- uses: purge_readings_by_range
SELECT *, ((batches_done * 20000 + total_batches) // (2 * total_batches) * 0.01)::DECIMAL(5,2)
              AS percent_complete
FROM (SELECT count(*) OVER so_far AS batches_done, count(*) OVER () AS total_batches,
             batch_end_id AS progress_id,
             (sum(records_deleted) OVER so_far)::BIGINT AS total_deleted,
             (sum(records_deleted) OVER () - sum(records_deleted) OVER so_far)::BIGINT
                 AS records_remaining
      FROM purge_readings_by_range
      WINDOW so_far AS (ORDER BY batch_start_id))
WHERE batches_done % 1000 = 0 OR batches_done = total_batches
