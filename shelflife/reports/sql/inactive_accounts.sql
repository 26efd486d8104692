-- uses: inactive_contact
SELECT contact_id, max(moved_out) FILTER (moved_out < '2018-08-01') AS last_move_out,
       count(*) FILTER (moved_out < '2018-08-01') AS old_tenancies,
       count(*) FILTER ((moved_out < '2018-08-01') IS NOT TRUE) AS other_tenancies
FROM dated_tenant SEMI JOIN inactive_contact USING (contact_id) GROUP BY ALL
