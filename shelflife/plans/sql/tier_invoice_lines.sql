-- uses: dated_line
SELECT CASE WHEN line_date < '2018-08-01' THEN 'delete'
            WHEN line_date < '2022-08-01' THEN 'archive' ELSE 'keep' END AS tier,
       year(line_date)::INTEGER AS line_year, count(*) AS line_count,
       count(DISTINCT invoice_id) AS invoices, sum(amount)::DECIMAL(22,2) AS total_amount
FROM dated_line GROUP BY ALL
