-- uses: deletable_reading, inactive_contact, closed_contact
SELECT table_name, cutoff_id, cutoff_date, n AS estimated_deletions,
       ((n * 20000 + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5,2) AS percentage,
       recent AS recent_under_cutoff, if(recent = 0, 'SAFE', 'DANGER') AS safety_status
FROM (
    SELECT 'reading' AS table_name, cutoff_id, TIMESTAMP '2023-08-01' AS cutoff_date,
           (SELECT count(*) FROM deletable_reading) AS n, (SELECT count(*) FROM reading) AS total,
           (SELECT count(*) FROM judged_reading
            WHERE reading_id <= cutoff_id AND is_recent AND NOT billed) AS recent
    FROM (SELECT max(reading_id) AS cutoff_id FROM judged_reading WHERE is_old)
    UNION ALL
    SELECT 'contact_accounts', cutoff, TIMESTAMP '2018-08-01', n, (SELECT count(*) FROM contact),
           (SELECT count(*) FROM contact SEMI JOIN recent_activity USING (contact_id)
            WHERE contact_id <= cutoff)
    FROM (SELECT max(contact_id) AS cutoff, count(*) AS n FROM inactive_contact)
    UNION ALL
    SELECT 'contact_communities', cutoff, TIMESTAMP '2018-08-01', n, (SELECT count(*) FROM contact),
           (SELECT count(*) FROM contact
            WHERE contact_id <= cutoff AND last_updated_on >= '2018-08-01')
    FROM (SELECT max(contact_id) AS cutoff, count(*) AS n FROM closed_contact)
)
