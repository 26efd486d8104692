WITH seen AS (
    SELECT 'before' AS side, 'contact' AS table_name, contact_id AS row_id FROM contact
    UNION ALL SELECT 'before', 'community_logical_unit', logical_unit_id FROM community_logical_unit
    UNION ALL SELECT 'before', source_table, record_id FROM side_record
    UNION ALL SELECT 'after', 'contact', contact_id FROM contact_after
    UNION ALL
    SELECT 'after', 'community_logical_unit', logical_unit_id FROM community_logical_unit_after
    UNION ALL SELECT 'after', source_table, record_id FROM side_record_after
), counted AS (
    SELECT table_name, row_id, count(*) FILTER (side = 'before') AS before_rows,
           count(*) FILTER (side = 'after') AS after_rows,
           count(*) FILTER (side = 'trail') AS trail_rows
    FROM (FROM seen UNION ALL
          SELECT 'trail', table_name, row_id FROM purge_trail SEMI JOIN seen USING (table_name))
    GROUP BY ALL
), compared AS (
    SELECT 'contact' AS table_name, contact_id AS row_id,
           a.contact_type_id IS DISTINCT FROM b.contact_type_id AS contact_type_id,
           a.object_type_id IS DISTINCT FROM b.object_type_id AS object_type_id,
           a.object_id IS DISTINCT FROM b.object_id AS object_id,
           a.company_name IS DISTINCT FROM b.company_name AS company_name,
           a.first_name IS DISTINCT FROM b.first_name AS first_name,
           a.last_name IS DISTINCT FROM b.last_name AS last_name,
           a.last_updated_on IS DISTINCT FROM b.last_updated_on AS last_updated_on
    FROM contact b JOIN contact_after a USING (contact_id)
    UNION ALL BY NAME
    SELECT 'community_logical_unit' AS table_name, logical_unit_id AS row_id,
           a.logical_unit_parent_id IS DISTINCT FROM b.logical_unit_parent_id
               AS logical_unit_parent_id,
           a.unit_name IS DISTINCT FROM b.unit_name AS unit_name,
           a.unit_attributes IS DISTINCT FROM b.unit_attributes AS unit_attributes
    FROM community_logical_unit b JOIN community_logical_unit_after a USING (logical_unit_id)
    UNION ALL BY NAME
    SELECT source_table AS table_name, record_id AS row_id,
           a.object_type_id IS DISTINCT FROM b.object_type_id AS object_type_id,
           a.object_id IS DISTINCT FROM b.object_id AS object_id,
           a.contact_id IS DISTINCT FROM b.contact_id AS contact_id,
           a.parent_table IS DISTINCT FROM b.parent_table AS parent_table,
           a.parent_id IS DISTINCT FROM b.parent_id AS parent_id,
           a.record_date IS DISTINCT FROM b.record_date AS record_date,
           a.size_bytes IS DISTINCT FROM b.size_bytes AS size_bytes,
           a.body_text IS DISTINCT FROM b.body_text AS body_text
    FROM side_record b JOIN side_record_after a USING (source_table, record_id)
), changed AS (
    SELECT table_name, row_id, string_agg(DISTINCT name, ',' ORDER BY name) AS names
    FROM (UNPIVOT compared ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME name VALUE differs)
    WHERE differs GROUP BY ALL
)
SELECT table_name, row_id, finding, after_rows, trail_rows,
       if(finding = 'changed', names, NULL) AS changed_columns
FROM counted LEFT JOIN changed USING (table_name, row_id), unnest([
    if(before_rows > 0 AND after_rows = 0 AND trail_rows = 0, 'unlogged_loss', NULL),
    if(before_rows > 0 AND after_rows > 0 AND trail_rows > 0, 'logged_survivor', NULL),
    if(before_rows = 0 AND trail_rows > 0, 'unknown_logged', NULL),
    if(before_rows = 0 AND after_rows > 0, 'added', NULL),
    if(after_rows > 1, 'repeated', NULL),
    if(names IS NOT NULL, 'changed', NULL)
]) t(finding)
WHERE finding IS NOT NULL
