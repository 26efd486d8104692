WITH RECURSIVE path (dependent_table, parent_table, depth_level) AS (
    SELECT table_name, referenced_table_name, 1 FROM data_dictionary
    WHERE referenced_table_name = 'contact'
    UNION ALL
    SELECT table_name, referenced_table_name, depth_level + 1
    FROM data_dictionary JOIN path ON referenced_table_name = dependent_table WHERE depth_level < 5
)
SELECT *, count(*) AS paths FROM path GROUP BY ALL
