SELECT *, coalesce(created_date, updated_date, invoice_date) AS line_date FROM invoice_detail
