-- uses: line_bill_pair
WITH pairs AS (
    SELECT *, if(due < '2020-08-01', 'DELETABLE', 'RETAIN') AS category
    FROM line_bill_pair WHERE due > '1900-01-01'
), counts AS (
    SELECT table_name, category, count(id) AS n, count(DISTINCT id) AS distinct_lines,
           (sum(count(id)) OVER (PARTITION BY table_name))::BIGINT AS total,
           min(id) AS min_id, max(id) AS max_id
    FROM (SELECT table_name, unnest(['DELETABLE', 'RETAIN']) AS category
          FROM unnest(['invoice_detail', 'subscription_invoice_detail']) t(table_name))
    LEFT JOIN pairs USING (table_name, category) GROUP BY 1, 2
)
SELECT table_name, category, n AS record_count, distinct_lines,
       ((n * 20000 + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5,2) AS percentage,
       min_id, max_id, 'ID range: ' || min_id || ' to ' || max_id AS id_range
FROM counts
