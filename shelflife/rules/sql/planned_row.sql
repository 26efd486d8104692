-- uses: deletable_reading, reading_cutoff, inactive_contact, account_row
SELECT table_name, row_id FROM account_row SEMI JOIN inactive_contact USING (contact_id)
UNION ALL
SELECT 'reading', reading_id FROM deletable_reading WHERE reading_id < (FROM reading_cutoff)
