SELECT CASE WHEN created_date IS NULL THEN 'undated'
            WHEN created_date >= '2020-08-01' THEN 'recent'
            WHEN invoice_id IS NULL THEN 'no_invoice'
            WHEN EXISTS (FROM side_record
                         WHERE source_table = 'invoice_legal_hold' AND parent_id = invoice_id)
                THEN 'held'
            ELSE 'deleted' END AS outcome,
       count(*) AS line_count, count(DISTINCT invoice_id) AS invoices,
       sum(amount)::DECIMAL(22,2) AS total_amount
FROM invoice_detail GROUP BY 1
