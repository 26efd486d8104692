-- uses: inactive_contact, account_row
WITH owned AS (
    SELECT table_name, contact_id,
           (SELECT coalesce(max(batch_end_id), 0) FROM deletion_log l
            WHERE l.table_name = a.table_name) AS p
    FROM account_row a SEMI JOIN inactive_contact USING (contact_id)
), ranges AS (
    SELECT table_name, p + 1 + (contact_id - p - 1) // 1000 * 1000 AS start, count(*) AS n
    FROM owned WHERE contact_id > p GROUP BY ALL
)
SELECT table_name, start AS batch_start_id,
       least(start + 999, (SELECT max(contact_id) FROM inactive_contact)) AS batch_end_id,
       n AS records_deleted
FROM ranges
