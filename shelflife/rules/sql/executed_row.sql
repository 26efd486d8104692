-- The rows that the three phases of an execution remove.
-- uses: judged_reading, reading_cutoff, closed_contact, contact_row
SELECT 'readings' AS phase, 'reading' AS table_name, reading_id AS row_id FROM judged_reading
WHERE reading_date < '2023-08-01' AND NOT billed_by_id AND reading_id <= (FROM reading_cutoff)
UNION ALL
SELECT if(c.object_type_id = 49, 'communities', 'others'), table_name, row_id
FROM contact_row JOIN closed_contact c USING (contact_id)
WHERE filed_under IS NULL
   OR filed_under = c.object_type_id AND NOT (filed_under = 49 AND table_name LIKE 'email%')
