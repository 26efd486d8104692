-- uses: code_name
SELECT reason, contact_id, company_name, name AS contact_type, last_updated_on
FROM (VALUES ('closed_only', true, false), ('prefix_only', false, true), ('both', true, true)
     ) t(reason, typed, prefixed)
JOIN contact ON typed = coalesce(contact_type_id = 3, false)
            AND prefixed = coalesce(upper(left(company_name, 2)) = 'ZY', false)
LEFT JOIN code_name
    ON code = contact_type_id AND table_name = 'contact_type' AND column_name = 'contact_type_id'
QUALIFY row_number() OVER (PARTITION BY reason ORDER BY contact_id) <= 10
