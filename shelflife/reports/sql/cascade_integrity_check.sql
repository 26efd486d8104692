-- uses: retired_contact, account_row, row_reference
WITH removed AS (FROM account_row SEMI JOIN retired_contact USING (contact_id))
SELECT table_name AS child_table, link_column, parent_table, count(*) AS violations,
       count(DISTINCT parent_id) AS removed_parents
FROM row_reference r
WHERE EXISTS (FROM removed p WHERE p.table_name = parent_table AND p.row_id = parent_id)
  AND NOT EXISTS (FROM removed c WHERE c.table_name = r.table_name AND c.row_id = r.row_id)
GROUP BY ALL
