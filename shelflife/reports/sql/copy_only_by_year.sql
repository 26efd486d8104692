-- uses: copy_only_row
SELECT year(dated)::INTEGER AS record_year, count(*) AS row_count,
       count(DISTINCT subscription_invoice_detail_id) AS distinct_ids,
       min(dated) AS earliest_date, max(dated) AS latest_date
FROM (SELECT *, coalesce(created_on, updated_on) AS dated FROM copy_only_row) GROUP BY ALL
