-- uses: copy_only_row
SELECT *, count(*) OVER (PARTITION BY subscription_invoice_detail_id) AS copy_rows
FROM copy_only_row
QUALIFY 1 = row_number() OVER (
    PARTITION BY subscription_invoice_detail_id
    ORDER BY updated_on DESC NULLS LAST, created_on DESC NULLS LAST, amount DESC NULLS LAST,
             subscription_id DESC NULLS LAST, invoice_detail_id DESC NULLS LAST,
             invoice_id DESC NULLS LAST)
