-- uses: every_row
WITH owners AS (
    SELECT *, unnest(['contact', 'tenant', 'community_logical_unit', 'sm_bill', 'invoice'])
                  AS candidate_table
    FROM (SELECT DISTINCT source_table, object_type_id, object_id FROM side_record
          WHERE object_type_id IS NOT NULL AND object_id IS NOT NULL)
), counts AS (
    SELECT source_table, object_type_id, candidate_table, count(*) AS ids, count(row_id) AS n,
           (SELECT count(*) FROM every_row r WHERE r.table_name = candidate_table) AS candidate_rows
    FROM owners LEFT JOIN every_row ON table_name = candidate_table AND row_id = object_id
    GROUP BY 1, 2, 3
)
SELECT source_table, object_type_id, candidate_table, ids AS owner_ids, n AS matched_ids,
       ((n * 20000 + ids) // nullif(2 * ids, 0) * 0.01)::DECIMAL(5,2) AS percentage,
       candidate_rows,
       n > 0 AND 1 = row_number() OVER (PARTITION BY source_table, object_type_id
                                        ORDER BY n DESC, candidate_rows, candidate_table) AS is_best
FROM counts
