WITH ordered AS (
    SELECT *, coalesce(batch_start_id - 1 > max(batch_end_id) OVER (
                  PARTITION BY table_name ORDER BY batch_start_id, log_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM deletion_log WHERE batch_start_id <= batch_end_id
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY table_name ORDER BY batch_start_id, log_id)
                  AS stretch
    FROM ordered
)
SELECT *, lead(start_id) OVER (PARTITION BY table_name ORDER BY start_id) - end_id - 1 AS gap_after
FROM (SELECT table_name, min(batch_start_id) AS start_id, max(batch_end_id) AS end_id,
             count(*) AS batches, sum(records_deleted)::BIGINT AS records_deleted
      FROM numbered GROUP BY table_name, stretch)
