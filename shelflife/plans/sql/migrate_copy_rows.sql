-- uses: standing_copy_row
SELECT *, false AS migrated FROM subscription_invoice_detail
UNION ALL SELECT * EXCLUDE (copy_rows), true FROM standing_copy_row
