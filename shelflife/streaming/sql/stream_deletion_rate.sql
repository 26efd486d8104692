SELECT table_name, date_trunc('hour', deleted_at) AS hour_start, count(*) AS batches,
       sum(records_deleted)::BIGINT AS records_deleted,
       sum(records_deleted) / 60 AS records_per_minute,
       max(batch_end_id) AS progress_id, max(execution_time_ms) AS max_time_ms
FROM deletion_log WHERE deleted_at IS NOT NULL GROUP BY ALL
