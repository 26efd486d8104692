-- uses: invoice
WITH lines AS (
    SELECT invoice_detail_id, amount,
           CASE WHEN NOT EXISTS (FROM invoice i WHERE i.invoice_id = d.invoice_id) THEN 'invoice'
                WHEN NOT EXISTS (FROM sm_bill b WHERE b.invoice_id = d.invoice_id) THEN 'sm_bill'
                ELSE 'none' END AS missing_link
    FROM invoice_detail d
), judged AS (
    SELECT 'invoice_detail' AS table_name, missing_link, amount FROM lines
    UNION ALL
    SELECT 'subscription_invoice_detail', coalesce(missing_link, 'invoice_detail'), s.amount
    FROM subscription_invoice_detail s LEFT JOIN lines USING (invoice_detail_id)
)
SELECT table_name, missing_link, count(judged.table_name) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS total_amount
FROM (VALUES ('subscription_invoice_detail', 'invoice_detail'),
             ('subscription_invoice_detail', 'invoice'), ('subscription_invoice_detail', 'sm_bill'),
             ('invoice_detail', 'invoice'), ('invoice_detail', 'sm_bill')
     ) t(table_name, missing_link)
LEFT JOIN judged USING (table_name, missing_link) GROUP BY ALL
