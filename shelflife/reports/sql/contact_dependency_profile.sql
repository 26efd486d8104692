-- uses: direct_dependent
SELECT contact_id, contact_type_id,
       count(*) FILTER (table_name = 'subscription') AS subscriptions,
       count(*) FILTER (table_name = 'contact_batch') AS batches,
       count(*) FILTER (table_name = 'bank') AS banks,
       count(*) FILTER (table_name = 'contact_logical_unit') AS unit_links,
       count(*) FILTER (table_name = 'customer_profile') AS profiles,
       count(*) FILTER (table_name = 'email') AS emails,
       count(*) FILTER (table_name = 'address') AS addresses,
       count(*) FILTER (table_name = 'phone') AS phones,
       count(*) FILTER (table_name = 'note') AS notes,
       count(*) FILTER (table_name = 'tenant') AS tenants,
       count(table_name) AS total_dependents
FROM contact LEFT JOIN direct_dependent USING (contact_id) GROUP BY ALL
