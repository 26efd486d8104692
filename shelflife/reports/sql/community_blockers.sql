-- uses: contact_blockers
SELECT contact_id, coalesce(last_updated_on < '2018-08-01', false) AS is_stale,
       active_tenants, recent_batches, legal_hold,
       is_stale AND active_tenants = 0 AND recent_batches = 0 AND NOT legal_hold AS deletable
FROM contact JOIN contact_blockers USING (contact_id)
WHERE object_type_id = 49 AND (contact_type_id = 3 OR upper(left(company_name, 2)) = 'ZY')
