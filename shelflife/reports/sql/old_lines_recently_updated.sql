SELECT invoice_detail_id, invoice_id, amount, coalesce(created_date, invoice_date) AS origin_date,
       updated_date
FROM invoice_detail WHERE origin_date < '2020-08-01' AND updated_date >= '2024-08-01'
