WITH pairs AS (
    SELECT subscription_invoice_detail_id, list_distinct([
        if(c.amount IS DISTINCT FROM m.amount, 'amount', NULL),
        if(c.created_on IS DISTINCT FROM m.created_on, 'created_on', NULL),
        if(c.invoice_detail_id IS DISTINCT FROM m.invoice_detail_id, 'invoice_detail_id', NULL),
        if(c.subscription_id IS DISTINCT FROM m.subscription_id, 'subscription_id', NULL)
    ]) AS changed
    FROM subscription_invoice_detail_1 c
    JOIN subscription_invoice_detail m USING (subscription_invoice_detail_id)
)
SELECT subscription_invoice_detail_id, count(*) AS copy_rows,
       count(*) FILTER (len(changed) > 0) AS differing_rows,
       array_to_string(list_sort(list_distinct(flatten(list(changed)))), ',') AS changed_columns
FROM pairs GROUP BY 1 HAVING differing_rows > 0
