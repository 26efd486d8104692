-- uses: every_row, row_width
WITH sizes AS (
    SELECT table_name, count(row_id) AS n, count(row_id) * coalesce(data_width, 0) AS data_bytes,
           count(row_id) * coalesce(index_width, 0) AS index_bytes
    FROM (FROM every_row
          UNION ALL
          SELECT unnest(['reading', 'sm_usage', 'contact', 'tenant', 'community_logical_unit',
                         'invoice_detail', 'sm_bill', 'subscription_invoice_detail',
                         'subscription_invoice_detail_1', 'deletion_log']), NULL)
    LEFT JOIN row_width USING (table_name) GROUP BY table_name, data_width, index_width
), listed AS (
    SELECT *, data_bytes + index_bytes AS size,
           (SELECT sum(data_bytes + index_bytes)::BIGINT FROM sizes) AS total
    FROM (FROM sizes
          UNION ALL
          SELECT 'TOTAL', sum(n)::BIGINT, sum(data_bytes)::BIGINT, sum(index_bytes)::BIGINT
          FROM sizes)
)
SELECT table_name, n AS row_count, data_bytes, index_bytes,
       ((size * 200 + 1048576) // 2097152 * 0.01)::DECIMAL(22,2) AS total_mb,
       ((size * 20000 + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5,2) AS percentage
FROM listed
