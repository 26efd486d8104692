SELECT * FROM subscription_invoice_detail_1
ANTI JOIN subscription_invoice_detail USING (subscription_invoice_detail_id)
