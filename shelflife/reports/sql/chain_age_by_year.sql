-- uses: line_bill_pair
SELECT table_name, payment_year, n AS record_count, distinct_lines,
       ((n * 20000 + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5,2) AS percentage,
       earliest_due, latest_due
FROM (SELECT table_name, year(due)::INTEGER AS payment_year, count(*) AS n,
             (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS total,
             count(DISTINCT id) AS distinct_lines, min(due) AS earliest_due, max(due) AS latest_due
      FROM line_bill_pair WHERE due > '1900-01-01' AND due < '2030-01-01' GROUP BY 1, 2)
