-- uses: closed_contact, held_unit, unit_ancestor
WITH retired AS (
    SELECT object_id FROM contact WHERE object_type_id = 49 GROUP BY 1
    HAVING bool_and(contact_id IN (SELECT contact_id FROM closed_contact))
), tree AS (
    SELECT unit, ancestor AS top_unit_id FROM unit_ancestor JOIN retired ON object_id = ancestor
    WHERE above IS NULL
)
SELECT unit AS logical_unit_id, top_unit_id,
       (SELECT max(steps) + 1 FROM unit_ancestor a WHERE a.ancestor = t.unit) AS delete_round
FROM tree t
WHERE top_unit_id NOT IN (SELECT top_unit_id FROM tree JOIN held_unit ON logical_unit_id = unit)
