-- uses: dated_tenant, held_unit
SELECT contact_id,
       (SELECT count(*) FROM dated_tenant t
        WHERE t.object_type_id = 49 AND t.object_id = c.contact_id
          AND (moved_out IS NULL OR moved_out >= '2018-08-01')) AS active_tenants,
       (SELECT count(DISTINCT b.record_id) FROM side_record l
        JOIN side_record b ON b.source_table = l.parent_table AND b.record_id = l.parent_id
        WHERE l.source_table = 'contact_batch' AND l.contact_id = c.contact_id
          AND b.source_table = 'batch' AND b.record_date >= '2018-08-01') AS recent_batches,
       EXISTS (FROM held_unit WHERE logical_unit_id = c.object_id) AS legal_hold
FROM contact c
