-- uses: every_row, purge_all_targets, purge_readings_by_range, purge_readings_by_id_link
-- uses: purge_staged_accounts, purge_inactive_accounts, purge_closed_communities
-- uses: purge_tenant_contacts, purge_contacts_by_level, purge_community_units, purge_orphans
-- uses: purge_invoice_lines_with_holds, purge_lines_by_due_date, purge_expired_invoices
-- uses: purge_email_attachments, purge_side_tables, tier_invoice_lines
WITH lost(purge_name, table_name, n) AS (
    SELECT 'purge_all_targets', table_name, rows_deleted FROM purge_all_targets
    UNION ALL
    SELECT 'purge_readings_by_range', 'reading', records_deleted FROM purge_readings_by_range
    UNION ALL
    SELECT 'purge_readings_by_id_link', 'reading', readings
    FROM purge_readings_by_id_link WHERE outcome = 'deleted'
    UNION ALL SELECT 'purge_staged_accounts', table_name, rows_deleted FROM purge_staged_accounts
    UNION ALL
    SELECT 'purge_inactive_accounts', table_name, rows_deleted FROM purge_inactive_accounts
    UNION ALL
    SELECT 'purge_closed_communities', table_name, rows_deleted FROM purge_closed_communities
    UNION ALL SELECT 'purge_tenant_contacts', table_name, 1 FROM purge_tenant_contacts
    UNION ALL
    SELECT 'purge_contacts_by_level', table_name, rows_deleted FROM purge_contacts_by_level
    UNION ALL SELECT 'purge_community_units', 'community_logical_unit', 1 FROM purge_community_units
    UNION ALL SELECT 'purge_orphans', source_table, 1 FROM purge_orphans
    UNION ALL
    SELECT 'purge_invoice_lines_with_holds', 'invoice_detail', line_count
    FROM purge_invoice_lines_with_holds WHERE outcome = 'deleted'
    UNION ALL
    SELECT 'purge_lines_by_due_date', table_name, rows_deleted FROM purge_lines_by_due_date
    UNION ALL SELECT 'purge_expired_invoices', table_name, rows_deleted FROM purge_expired_invoices
    UNION ALL
    SELECT 'purge_email_attachments', source_table, rows_deleted FROM purge_email_attachments
    UNION ALL SELECT 'purge_side_tables', source_table, rows_deleted FROM purge_side_tables
    UNION ALL
    SELECT 'tier_invoice_lines', 'invoice_detail', line_count
    FROM tier_invoice_lines WHERE tier = 'delete'
)
SELECT purge_name, table_name, total AS total_rows, n AS rows_to_delete,
       ((n * 20000 + total) // (2 * total) * 0.01)::DECIMAL(5,2) AS percentage,
       2 * n > total AS over_limit,
       if(bool_or(2 * n > total) OVER (PARTITION BY purge_name), 'REFUSED', 'ALLOWED') AS status
FROM (SELECT purge_name, table_name, sum(n)::BIGINT AS n FROM lost GROUP BY ALL)
JOIN (SELECT table_name, count(*) AS total FROM every_row GROUP BY ALL) USING (table_name)
WHERE n > 0
