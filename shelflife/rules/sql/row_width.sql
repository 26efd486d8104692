SELECT table_name,
       coalesce(sum(data_bytes), 0)::BIGINT AS data_width,
       coalesce(sum(index_bytes), 0)::BIGINT AS index_width,
       data_width + index_width AS width
FROM data_dictionary GROUP BY table_name
