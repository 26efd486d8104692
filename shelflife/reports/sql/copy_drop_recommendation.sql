-- uses: copy_only_row, row_width
SELECT *,
       CASE WHEN unique_rows = 0 THEN 'NONE' WHEN total_amount > 100000 THEN 'HIGH'
            WHEN total_amount > 10000 THEN 'MEDIUM' ELSE 'LOW' END AS risk,
       CASE WHEN unique_rows = 0 THEN 'SAFE_TO_DELETE'
            WHEN total_amount > 50000 THEN 'DO_NOT_DELETE'
            WHEN total_amount > 1000 THEN 'INVESTIGATE_FURTHER'
            ELSE 'MIGRATE_FIRST' END AS recommendation,
       (SELECT count(*) FROM subscription_invoice_detail_1) * coalesce(
           (SELECT width FROM row_width WHERE table_name = 'subscription_invoice_detail_1'), 0)
           AS copy_bytes,
       if(unique_rows = 0, 'FULL', 'PARTIAL') AS savings,
       format('{:,} rows worth {:,.2f} exist only in the copy; {}.', unique_rows, total_amount,
              CASE recommendation
                  WHEN 'SAFE_TO_DELETE' THEN 'back the copy up and drop it'
                  WHEN 'DO_NOT_DELETE' THEN 'keep the copy until finance has reconciled them'
                  WHEN 'MIGRATE_FIRST'
                      THEN 'merge those rows into the main table, then drop the copy'
                  ELSE 'find out why the main table lacks them before deciding' END
       ) AS justification
FROM (SELECT count(*) AS unique_rows, coalesce(sum(amount), 0)::DECIMAL(22,2) AS total_amount,
             coalesce(avg(amount), 0) AS avg_amount,
             coalesce(max(amount), 0)::DECIMAL(12,2) AS max_amount
      FROM copy_only_row)
