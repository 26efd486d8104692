-- uses: account_row, inactive_contact, dated_tenant
SELECT table_name, row_id, contact_id
FROM account_row SEMI JOIN inactive_contact USING (contact_id)
WHERE contact_id IN (
    SELECT contact_id FROM dated_tenant WHERE moved_out IS NULL OR moved_out >= '2018-08-01'
)
