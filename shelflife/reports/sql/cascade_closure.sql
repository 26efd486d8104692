-- uses: retired_contact, row_reference
WITH RECURSIVE reached (table_name, row_id, depth) USING KEY (table_name, row_id) AS (
    SELECT 'contact', contact_id, 0 FROM retired_contact
    UNION ALL
    SELECT DISTINCT r.table_name, r.row_id, depth + 1
    FROM row_reference r JOIN reached p ON p.table_name = parent_table AND p.row_id = parent_id
    WHERE NOT EXISTS (FROM recurring.reached s
                      WHERE s.table_name = r.table_name AND s.row_id = r.row_id)
)
FROM reached
