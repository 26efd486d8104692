SELECT log_id, table_name, records_deleted, execution_time_ms,
       (records_deleted - avg(records_deleted) OVER t)
           / nullif(stddev_pop(records_deleted) OVER t, 0) AS volume_score,
       (execution_time_ms - avg(execution_time_ms) OVER t)
           / nullif(stddev_pop(execution_time_ms) OVER t, 0) AS time_score
FROM deletion_log WINDOW t AS (PARTITION BY table_name)
-- Rounding keeps a score of exactly 3 from passing on floating-point noise.
QUALIFY round(abs(volume_score), 12) > 3 OR round(time_score, 12) > 3
