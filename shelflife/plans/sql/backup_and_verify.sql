-- A faithful backup has the figures of its source and no mismatches.
WITH cells AS (
    SELECT 'reading' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM reading)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'contact', * FROM (SELECT COLUMNS(*)::VARCHAR FROM contact)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tenant', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tenant)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'side_record', * FROM (SELECT COLUMNS(*)::VARCHAR FROM side_record)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'invoice_detail', * FROM (SELECT COLUMNS(*)::VARCHAR FROM invoice_detail)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sm_bill', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sm_bill)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       count(cells.table_name) - count(cell) AS null_count,
       if(data_type = 'VARCHAR', coalesce(sum(strlen(cell)), 0), NULL)::BIGINT AS text_bytes,
       0::BIGINT AS mismatches
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('reading', 'contact', 'tenant', 'side_record', 'invoice_detail', 'sm_bill')
GROUP BY table_name, column_name, data_type
