-- uses: unit_ancestor
SELECT logical_unit_id,
       CASE WHEN ancestor IS NULL THEN 'cyclic' WHEN above IS NULL THEN 'rooted'
            ELSE 'broken' END AS status,
       ancestor AS top_unit_id, steps AS depth
FROM community_logical_unit
LEFT JOIN (FROM unit_ancestor ANTI JOIN community_logical_unit ON logical_unit_id = above)
    ON unit = logical_unit_id
