-- Each unit with itself and each existing unit above it, once, and the steps between them.
WITH RECURSIVE walk AS (
    SELECT logical_unit_id AS unit, logical_unit_id AS ancestor, logical_unit_parent_id AS above,
           0 AS steps, [logical_unit_id] AS seen
    FROM community_logical_unit
    UNION ALL
    SELECT unit, logical_unit_id, logical_unit_parent_id, steps + 1, seen || [logical_unit_id]
    FROM walk JOIN community_logical_unit ON logical_unit_id = above
    WHERE NOT list_contains(seen, logical_unit_id)
)
SELECT unit, ancestor, above, steps FROM walk
