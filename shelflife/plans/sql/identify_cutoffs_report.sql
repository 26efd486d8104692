-- uses: deletable_reading, reading_cutoff, retired_contact
SELECT *, if(bool_and(is_safe) OVER (), 'SAFE', 'REQUIRES_REVIEW') AS safety_status FROM (
    SELECT 'reading' AS table_name, cutoff AS cutoff_id, TIMESTAMP '2023-08-01' AS cutoff_date,
           (SELECT count(*) FROM reading) AS total_rows,
           (SELECT count(*) FROM deletable_reading WHERE reading_id < cutoff)
               AS estimated_deletions,
           true AS is_safe
    FROM reading_cutoff
    UNION ALL
    SELECT 'contact', cutoff, TIMESTAMP '2018-08-01', (SELECT count(*) FROM contact), n,
           NOT EXISTS (FROM contact WHERE contact_id <= cutoff AND last_updated_on >= '2018-08-01')
    FROM (SELECT max(contact_id) AS cutoff, count(*) AS n FROM retired_contact)
)
