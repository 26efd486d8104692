SELECT 'reading' AS table_name, TIMESTAMP '2025-08-01' AS as_of,
       TIMESTAMP '2023-08-01' AS cutoff_date, max(reading_id) AS cutoff_id, count(*) AS candidates
FROM reading WHERE date_imported < '2023-08-01'
UNION ALL
SELECT 'contact', TIMESTAMP '2025-08-01', TIMESTAMP '2018-08-01', max(contact_id), count(*)
FROM contact WHERE last_updated_on < '2018-08-01'
UNION ALL
SELECT 'log', TIMESTAMP '2025-08-01', TIMESTAMP '2023-08-01', max(record_id), count(*)
FROM side_record WHERE source_table = 'log' AND record_date < '2023-08-01'
UNION ALL
SELECT 'invoice_detail', TIMESTAMP '2025-07-01', TIMESTAMP '2020-07-01',
       max(invoice_detail_id), count(*)
FROM invoice_detail WHERE created_date < '2020-07-01'
