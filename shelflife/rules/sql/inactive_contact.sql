-- uses: dated_tenant, recent_activity
SELECT * FROM contact c
WHERE EXISTS (FROM dated_tenant t WHERE t.contact_id = c.contact_id AND moved_out < '2018-08-01')
  AND NOT EXISTS (FROM recent_activity a WHERE a.contact_id = c.contact_id)
