-- uses: unit_ancestor, held_unit
SELECT contact_id, count(unit) AS units, count(logical_unit_id) AS held_units,
       min(steps) FILTER (logical_unit_id IS NOT NULL) AS nearest_hold_depth,
       held_units > 0 AND count(*) FILTER (logical_unit_id = object_id) = 0 AS hidden_hold
FROM contact LEFT JOIN unit_ancestor ON ancestor = object_id
LEFT JOIN held_unit ON logical_unit_id = unit
WHERE object_type_id = 49 GROUP BY contact_id
