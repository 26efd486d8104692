-- uses: inactive_contact, contact_row
SELECT table_name, row_id, contact_id FROM contact_row JOIN inactive_contact USING (contact_id)
WHERE object_type_id = 94 AND coalesce(filed_under, 94) = 94
