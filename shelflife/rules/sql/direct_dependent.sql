-- The rows that point straight at a contact, by contact_id or at the contact type.
-- uses: contact_row
SELECT table_name, contact_id FROM contact_row
WHERE coalesce(filed_under, 1) = 1
  AND table_name NOT IN ('contact', 'email_attachment', 'email_preview')
UNION ALL SELECT 'tenant', object_id FROM tenant WHERE object_type_id = 1
