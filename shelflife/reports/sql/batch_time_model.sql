SELECT table_name, count(*) AS batches,
       regr_intercept(execution_time_ms, records_deleted) AS fixed_ms,
       regr_slope(execution_time_ms, records_deleted) AS ms_per_record,
       fixed_ms + 1000 * ms_per_record AS predicted_ms_1000
FROM deletion_log WHERE execution_time_ms IS NOT NULL
GROUP BY table_name HAVING count(DISTINCT records_deleted) > 1
