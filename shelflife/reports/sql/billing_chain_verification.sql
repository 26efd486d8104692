-- uses: line_bill_pair
WITH linked AS (
    SELECT d.invoice_id
    FROM subscription_invoice_detail JOIN invoice_detail d USING (invoice_detail_id)
), pairs AS (FROM line_bill_pair WHERE table_name = 'subscription_invoice_detail')
SELECT 1 AS step_number, count(*) AS record_count, count(*) AS distinct_lines
FROM subscription_invoice_detail
UNION ALL SELECT 2, count(*), count(*) FROM linked
UNION ALL SELECT 3, count(*), count(*) FROM linked JOIN invoice USING (invoice_id)
UNION ALL SELECT 4, count(*), count(DISTINCT id) FROM pairs
UNION ALL SELECT 5, count(*), count(DISTINCT id) FROM pairs
          WHERE due > '1900-01-01' AND due < '2030-01-01'
