SELECT record_id AS invoice_id FROM side_record WHERE source_table = 'invoice'
