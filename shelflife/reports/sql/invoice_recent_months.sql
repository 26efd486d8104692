-- uses: dated_line
SELECT strftime(line_date, '%Y-%m') AS line_month, count(*) AS line_count,
       sum(amount)::DECIMAL(22,2) AS total_amount
FROM dated_line WHERE line_date >= '2022-08-01' GROUP BY ALL
