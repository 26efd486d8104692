SELECT * FROM contact
WHERE last_updated_on < '2018-08-01'
  AND (contact_type_id = 3 OR upper(left(company_name, 2)) = 'ZY')
