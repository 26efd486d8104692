SELECT table_name, count(*) AS batches, sum(records_deleted)::BIGINT AS total_deleted,
       max(batch_end_id) AS progress_id, max(batch_end_id) + 1 AS resume_id,
       min(deleted_at) AS started, max(deleted_at) AS last_batch,
       avg(execution_time_ms) AS avg_time_ms
FROM deletion_log GROUP BY ALL
