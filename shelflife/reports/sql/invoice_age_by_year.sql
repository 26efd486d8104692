-- uses: dated_line
SELECT line_year, n AS line_count,
       ((n * 20000 + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5,2) AS percentage,
       total_amount
FROM (SELECT year(line_date)::INTEGER AS line_year, count(*) AS n,
             (SELECT count(*) FROM invoice_detail) AS total,
             sum(amount)::DECIMAL(22,2) AS total_amount
      FROM dated_line GROUP BY 1)
