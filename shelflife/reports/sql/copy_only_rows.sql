-- uses: standing_copy_row
SELECT * EXCLUDE (invoice_id) FROM standing_copy_row
ORDER BY subscription_invoice_detail_id LIMIT 20
