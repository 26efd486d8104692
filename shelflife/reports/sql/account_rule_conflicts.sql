-- uses: inactive_contact, stale_account
SELECT *, if(is_inactive AND is_stale AND NOT has_live_tenancy, 'CLEAR', 'REVIEW') AS verdict
FROM (SELECT *, EXISTS (FROM dated_tenant t WHERE t.contact_id = c.contact_id
                          AND (moved_out < '2018-08-01') IS NOT TRUE) AS has_live_tenancy
      FROM (SELECT contact_id, i.contact_id IS NOT NULL AS is_inactive,
                   s.contact_id IS NOT NULL AS is_stale
            FROM inactive_contact i FULL JOIN stale_account s USING (contact_id)) c)
