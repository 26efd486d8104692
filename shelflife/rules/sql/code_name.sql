SELECT table_name, column_name, c.code AS code, min(c.code_name) AS name
FROM (SELECT table_name, column_name, unnest(codes) AS c FROM data_dictionary)
WHERE c.code IS NOT NULL
GROUP BY ALL
