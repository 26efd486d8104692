-- uses: every_row
WITH sizes AS (
    SELECT table_name, count(row_id) AS n
    FROM (FROM every_row
          UNION ALL
          SELECT unnest(['reading', 'sm_usage', 'contact', 'tenant', 'community_logical_unit',
                         'invoice_detail', 'sm_bill', 'subscription_invoice_detail',
                         'subscription_invoice_detail_1', 'deletion_log']), NULL)
    GROUP BY ALL
)
SELECT d.table_name, column_name, referenced_table_name, referenced_column_name,
       c.n AS child_rows, p.n AS parent_rows
FROM data_dictionary d
LEFT JOIN sizes c ON c.table_name = d.table_name
LEFT JOIN sizes p ON p.table_name = referenced_table_name
WHERE referenced_table_name IS NOT NULL
