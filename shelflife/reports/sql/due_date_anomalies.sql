-- uses: line_bill_pair
SELECT issue, count(id) AS record_count, count(DISTINCT id) AS distinct_lines,
       count(DISTINCT sm_bill_id) AS distinct_bills
FROM unnest(['missing', 'zero_date', 'unreadable', 'future', 'too_old']) t(issue)
LEFT JOIN line_bill_pair
    ON table_name = 'invoice_detail'
   AND issue = CASE WHEN payment_due_date IS NULL THEN 'missing'
                    WHEN payment_due_date = '0000-00-00 00:00:00' THEN 'zero_date'
                    WHEN due IS NULL THEN 'unreadable'
                    WHEN due > '2030-01-01' THEN 'future'
                    WHEN due < '1990-01-01' THEN 'too_old' END
GROUP BY ALL
