-- Every reference by which a row can depend on a contact.
WITH owned AS (
    SELECT source_table AS name, record_id AS id, contact_id, object_type_id, object_id
    FROM side_record
    UNION ALL SELECT 'tenant', tenant_id, contact_id, object_type_id, object_id FROM tenant
)
SELECT name AS table_name, id AS row_id, 'contact_id' AS link_column,
       'contact' AS parent_table, contact_id AS parent_id
FROM owned
UNION ALL
SELECT name, id, 'object_id', if(object_type_id = 71, 'invoice', 'contact'), object_id
FROM owned WHERE object_type_id IN (1, 49, 94, 71)
UNION ALL SELECT source_table, record_id, 'parent_id', parent_table, parent_id FROM side_record
UNION ALL SELECT 'invoice_detail', invoice_detail_id, 'invoice_id', 'invoice', invoice_id
          FROM invoice_detail
UNION ALL SELECT 'sm_bill', sm_bill_id, 'invoice_id', 'invoice', invoice_id FROM sm_bill
UNION ALL SELECT 'sm_bill', sm_bill_id, 'tenant_id', 'tenant', tenant_id FROM sm_bill
UNION ALL SELECT 'subscription_invoice_detail', subscription_invoice_detail_id,
                 'invoice_detail_id', 'invoice_detail', invoice_detail_id
          FROM subscription_invoice_detail
