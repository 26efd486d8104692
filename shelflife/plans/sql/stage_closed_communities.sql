-- uses: closed_contact
SELECT contact_id, company_name AS community_name, last_updated_on AS closed_date,
       'Marked as closed/zy with no recent activity or legal holds' AS reason
FROM closed_contact
