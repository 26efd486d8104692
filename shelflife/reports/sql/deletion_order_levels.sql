WITH RECURSIVE base AS (
    SELECT DISTINCT table_name FROM data_dictionary WHERE table_type = 'BASE TABLE'
), edges AS (
    SELECT table_name AS a, referenced_table_name AS b FROM data_dictionary
    WHERE table_name IN (FROM base) AND referenced_table_name IN (FROM base)
), reach AS (
    FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
), grouped AS (
    SELECT table_name, least(table_name, min(mutual.b)) AS group_name,
           count(mutual.b) > 0 AS in_cycle
    FROM base
    LEFT JOIN (FROM reach INTERSECT SELECT b, a FROM reach) mutual ON mutual.a = table_name
    GROUP BY 1
), levels (group_name, level) AS (
    SELECT group_name, 1 FROM grouped
    UNION
    SELECT parent.group_name, level + 1
    FROM levels JOIN grouped child USING (group_name)
    JOIN edges ON a = child.table_name JOIN grouped parent ON parent.table_name = b
    WHERE parent.group_name <> child.group_name
)
SELECT table_name, max(level) AS delete_level, group_name, in_cycle
FROM grouped JOIN levels USING (group_name) GROUP BY ALL
