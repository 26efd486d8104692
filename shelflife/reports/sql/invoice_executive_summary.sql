-- uses: dated_line, line_bill_pair
WITH due AS (FROM line_bill_pair WHERE due > '1900-01-01')
SELECT *, format('{:,}', row_count) AS formatted FROM (
    SELECT 'total_lines' AS metric, count(*) AS row_count FROM dated_line
    UNION ALL SELECT 'dated_lines', count(line_date) FROM dated_line
    UNION ALL SELECT 'undated_lines', count(*) FROM dated_line WHERE line_date IS NULL
    UNION ALL SELECT 'deletable_3y', count(*) FROM dated_line WHERE line_date < '2022-08-01'
    UNION ALL SELECT 'deletable_5y', count(*) FROM dated_line WHERE line_date < '2020-08-01'
    UNION ALL SELECT 'subscription_lines', count(*) FROM subscription_invoice_detail
    UNION ALL SELECT 'copy_rows', count(*) FROM subscription_invoice_detail_1
    UNION ALL SELECT 'lines_with_due_date', count(DISTINCT id) FROM due
              WHERE table_name = 'invoice_detail' AND due < '2030-01-01'
    UNION ALL SELECT 'deletable_5y_by_due_date', count(DISTINCT id) FROM due
              WHERE table_name = 'invoice_detail' AND due < '2020-08-01'
    UNION ALL SELECT 'subscription_deletable_5y_by_due_date', count(DISTINCT id) FROM due
              WHERE table_name = 'subscription_invoice_detail' AND due < '2020-08-01'
)
