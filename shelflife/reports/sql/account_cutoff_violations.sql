-- uses: inactive_contact
SELECT contact_id, count(*) FILTER (source_table = 'invoice') AS recent_invoices,
       count(*) FILTER (source_table = 'journal_entry') AS recent_journal_entries,
       count(*) FILTER (source_table = 'note') AS recent_notes,
       count(*) FILTER (source_table = 'email') AS recent_emails, max(record_date) AS last_activity
FROM contact JOIN recent_activity USING (contact_id)
WHERE contact_id <= (SELECT max(contact_id) FROM inactive_contact) GROUP BY ALL
