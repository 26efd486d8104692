-- uses: code_name
SELECT code AS contact_type_id, name AS contact_type, count(contact_id) AS contact_count,
       (row_number() OVER (ORDER BY count(contact_id) DESC, code))::INTEGER AS usage_rank,
       regexp_matches(lower(coalesce(name, '')),
                      'clos|inact|term|end|zy|dead|cancel|expir|suspend') AS looks_closed,
       regexp_matches(lower(coalesce(name, '')),
                      'commun|proper|build|complex|site|location') AS looks_community,
       count(*) FILTER (last_updated_on < '2018-08-01') AS old_contacts,
       min(last_updated_on) FILTER (last_updated_on < '2018-08-01') AS oldest_update,
       max(last_updated_on) FILTER (last_updated_on < '2018-08-01') AS newest_update
FROM code_name LEFT JOIN contact c ON code = c.contact_type_id
WHERE table_name = 'contact_type' AND column_name = 'contact_type_id'
GROUP BY code, name
