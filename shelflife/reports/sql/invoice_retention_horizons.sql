-- uses: dated_line, row_width
SELECT retention_years, category, n AS line_count,
       ((n * 20000 + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5,2) AS percentage,
       total_amount,
       n * coalesce((SELECT width FROM row_width WHERE table_name = 'invoice_detail'), 0) / 1048576
           AS estimated_mb
FROM (SELECT retention_years, category, count(invoice_detail_id) AS n,
             (SELECT count(*) FROM invoice_detail) AS total,
             sum(amount)::DECIMAL(22,2) AS total_amount
      FROM (VALUES (3, 'deletable'), (3, 'retain'), (5, 'deletable'), (5, 'retain'),
                   (7, 'deletable'), (7, 'retain')) t(retention_years, category)
      LEFT JOIN dated_line
          ON (line_date < make_date(2025 - retention_years, 8, 1)) = (category = 'deletable')
      GROUP BY 1, 2)
