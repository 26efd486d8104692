-- uses: direct_dependent, retired_contact
SELECT table_name,
       if(table_name IN ('email', 'address', 'phone', 'note', 'tenant'), 'object_id', 'contact_id')
           AS link_column,
       coalesce(sum(n), 0)::BIGINT AS dependent_rows, count(n) AS contacts,
       coalesce(max(n), 0) AS most_per_contact
FROM unnest(['email', 'address', 'phone', 'note', 'tenant', 'bank', 'subscription',
             'contact_batch', 'contact_logical_unit', 'customer_profile']) t(table_name)
LEFT JOIN (SELECT table_name, contact_id, count(*) AS n
           FROM direct_dependent SEMI JOIN retired_contact USING (contact_id) GROUP BY ALL)
    USING (table_name)
GROUP BY ALL
