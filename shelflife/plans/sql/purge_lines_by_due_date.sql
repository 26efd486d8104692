-- uses: invoice, dated_bill
WITH expired AS (
    SELECT invoice_id FROM invoice JOIN dated_bill USING (invoice_id) GROUP BY 1
    HAVING count(*) = count(*) FILTER (due >= '1990-01-01' AND due < '2020-08-01')
), gone_line AS (
    SELECT invoice_detail_id FROM invoice_detail SEMI JOIN expired USING (invoice_id)
), judged AS (
    SELECT 'invoice_detail' AS table_name, invoice_detail_id AS id, amount,
           invoice_detail_id IN (FROM gone_line) AS gone
    FROM invoice_detail
    UNION ALL
    SELECT 'subscription_invoice_detail', subscription_invoice_detail_id, amount,
           coalesce(invoice_detail_id IN (FROM gone_line), false)
    FROM subscription_invoice_detail
)
SELECT table_name, count(*) FILTER (gone) AS rows_deleted,
       count(*) FILTER (NOT gone) AS rows_retained,
       coalesce(sum(amount) FILTER (gone), 0)::DECIMAL(22,2) AS amount_deleted,
       max(cutoff) AS cutoff_id, count(*) FILTER (NOT gone AND id < cutoff) AS kept_under_cutoff
FROM unnest(['invoice_detail', 'subscription_invoice_detail']) t(table_name)
LEFT JOIN (SELECT *, max(id) FILTER (gone) OVER (PARTITION BY table_name) AS cutoff FROM judged)
    USING (table_name)
GROUP BY ALL
