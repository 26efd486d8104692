WITH pairs AS (
    SELECT if(c.subscription_id IS NOT DISTINCT FROM m.subscription_id
              AND c.invoice_detail_id IS NOT DISTINCT FROM m.invoice_detail_id
              AND c.amount IS NOT DISTINCT FROM m.amount
              AND c.created_on IS NOT DISTINCT FROM m.created_on,
              'identical', 'different') AS null_safe,
           CASE WHEN c.subscription_id <> m.subscription_id
                  OR c.invoice_detail_id <> m.invoice_detail_id
                  OR coalesce(c.amount, 0) <> coalesce(m.amount, 0)
                  OR coalesce(c.created_on, '1900-01-01') <> coalesce(m.created_on, '1900-01-01')
                    THEN 'different'
                WHEN c.subscription_id IS NULL OR m.subscription_id IS NULL
                  OR c.invoice_detail_id IS NULL OR m.invoice_detail_id IS NULL THEN 'indeterminate'
                ELSE 'identical' END AS legacy
    FROM subscription_invoice_detail_1 c
    JOIN subscription_invoice_detail m USING (subscription_invoice_detail_id)
)
SELECT comparison, content_status, n AS record_count,
       ((n * 20000 + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5,2) AS percentage
FROM (SELECT *, (SELECT count(*) FROM pairs) AS total,
             (SELECT count(*) FROM pairs
              WHERE content_status = if(comparison = 'legacy', legacy, null_safe)) AS n
      FROM (VALUES ('null_safe', 'identical'), ('null_safe', 'different'), ('legacy', 'identical'),
                   ('legacy', 'different'), ('legacy', 'indeterminate')
           ) t(comparison, content_status))
