-- uses: retired_contact, code_name
SELECT (row_number() OVER (ORDER BY last_updated_on DESC, contact_id))::INTEGER AS review_rank,
       contact_id, company_name, first_name, last_name, last_updated_on, name AS contact_type,
       (DATE '2025-08-01' - last_updated_on::DATE)::INTEGER AS days_since_update
FROM contact JOIN code_name ON code = contact_type_id
WHERE table_name = 'contact_type' AND column_name = 'contact_type_id'
  AND contact_id <= (SELECT max(contact_id) FROM retired_contact)
  AND last_updated_on >= '2018-08-01'
QUALIFY review_rank <= 50
