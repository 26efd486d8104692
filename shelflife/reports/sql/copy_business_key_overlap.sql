WITH main AS (
    SELECT subscription_id, invoice_id, count(*) AS m FROM subscription_invoice_detail GROUP BY ALL
), copied AS (
    SELECT subscription_id, invoice_id, count(*) AS c FROM subscription_invoice_detail_1
    GROUP BY ALL
), judged AS (
    SELECT m, c, CASE WHEN subscription_id IS NULL OR invoice_id IS NULL THEN 'null_key'
                      WHEN c IS NULL THEN 'main_only' WHEN m IS NULL THEN 'copy_only'
                      ELSE 'both' END AS category
    FROM main FULL JOIN copied USING (subscription_id, invoice_id)
)
SELECT category, count(*) FILTER (judged.category <> 'null_key') AS distinct_keys,
       coalesce(sum(m), 0)::BIGINT AS main_rows, coalesce(sum(c), 0)::BIGINT AS copy_rows,
       coalesce(sum(m * c), 0)::BIGINT AS matching_pairs
FROM unnest(['both', 'main_only', 'copy_only', 'null_key']) t(category)
LEFT JOIN judged USING (category) GROUP BY ALL
