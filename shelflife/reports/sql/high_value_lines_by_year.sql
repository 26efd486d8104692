-- uses: dated_line
SELECT year(line_date)::INTEGER AS line_year, count(*) AS line_count,
       count(*) FILTER (amount > 10000) AS high_value_lines, max(amount) AS max_amount,
       avg(amount) AS avg_amount
FROM dated_line WHERE line_date < '2022-08-01' GROUP BY ALL
