WITH reasons AS (
    SELECT reason, count(contact_id) AS contacts,
           count(*) FILTER (object_type_id = 49) AS communities,
           count(*) FILTER (last_updated_on < '2018-08-01') AS stale_contacts,
           max(contact_id) FILTER (last_updated_on < '2018-08-01') AS cutoff_id
    FROM (VALUES ('closed_only', true, false), ('prefix_only', false, true), ('both', true, true)
         ) t(reason, typed, prefixed)
    LEFT JOIN contact ON typed = coalesce(contact_type_id = 3, false)
                     AND prefixed = coalesce(upper(left(company_name, 2)) = 'ZY', false)
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM contact
           WHERE contact_id <= cutoff_id AND last_updated_on >= '2018-08-01') AS recent_under_cutoff
FROM reasons
