WITH edges AS (
    SELECT DISTINCT table_name AS a, referenced_table_name AS b FROM data_dictionary
    WHERE referenced_table_name IS NOT NULL
)
SELECT table_name, (SELECT count(*) FROM edges WHERE a = table_name) AS refers_to,
       (SELECT count(*) FROM edges WHERE b = table_name) AS referred_by,
       NOT EXISTS (FROM edges WHERE a = table_name) AS is_independent,
       (SELECT string_agg(e.b, ',' ORDER BY e.b) FROM edges e
        JOIN edges back ON back.a = e.b AND back.b = e.a WHERE e.a = table_name) AS mutual_with
FROM (SELECT DISTINCT table_name FROM data_dictionary WHERE table_type = 'BASE TABLE')
