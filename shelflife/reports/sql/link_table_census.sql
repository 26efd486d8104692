SELECT 'logical_unit_hierarchy' AS relationship, count(*) AS row_count,
       count(DISTINCT logical_unit_parent_id) AS distinct_parents,
       NULL::BIGINT AS distinct_contacts,
       min(logical_unit_id) AS min_id, max(logical_unit_id) AS max_id
FROM community_logical_unit WHERE logical_unit_parent_id IS NOT NULL
UNION ALL
SELECT 'subscription_to_contact', count(*), NULL, count(DISTINCT contact_id),
       min(record_id), max(record_id)
FROM side_record WHERE source_table = 'subscription'
UNION ALL
SELECT 'batch_to_contact', count(*), count(DISTINCT parent_id), count(DISTINCT contact_id),
       min(record_id), max(record_id)
FROM side_record WHERE source_table = 'contact_batch'
