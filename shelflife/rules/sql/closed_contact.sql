-- uses: retired_contact, contact_blockers
SELECT c.* FROM retired_contact c JOIN contact_blockers USING (contact_id)
WHERE active_tenants = 0 AND recent_batches = 0 AND NOT legal_hold
