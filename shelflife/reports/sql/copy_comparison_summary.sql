WITH sides AS (
    SELECT 'subscription_invoice_detail' AS table_name, * FROM subscription_invoice_detail
    UNION ALL SELECT 'subscription_invoice_detail_1', * FROM subscription_invoice_detail_1
), shared AS (
    SELECT subscription_invoice_detail_id FROM subscription_invoice_detail
    INTERSECT SELECT subscription_invoice_detail_id FROM subscription_invoice_detail_1
), counts AS (
    SELECT table_name, count(subscription_invoice_detail_id) AS row_count,
           count(DISTINCT subscription_invoice_detail_id) AS ids,
           (SELECT count(*) FROM shared) AS n,
           min(coalesce(created_on, updated_on)) AS oldest_record,
           max(coalesce(created_on, updated_on)) AS newest_record
    FROM unnest(['subscription_invoice_detail', 'subscription_invoice_detail_1']) t(table_name)
    LEFT JOIN sides USING (table_name) GROUP BY 1
)
SELECT table_name, row_count, ids AS distinct_ids, n AS shared_ids, ids - n AS own_ids,
       ((n * 20000 + ids) // nullif(2 * ids, 0) * 0.01)::DECIMAL(5,2) AS shared_percentage,
       oldest_record, newest_record,
       (DATE '2025-08-01' - newest_record::DATE)::INTEGER AS days_since_newest,
       ids = n AS safe_to_drop
FROM counts
