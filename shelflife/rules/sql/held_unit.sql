SELECT DISTINCT logical_unit_id
FROM (SELECT logical_unit_id, unnest(unit_attributes) AS a FROM community_logical_unit)
WHERE lower(a.attribute_type) = 'legal hold' AND a.val_integer = 1
