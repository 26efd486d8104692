-- uses: dated_tenant, dated_bill
SELECT *, if(raw_text = '0000-00-00 00:00:00', 'zero_date', 'unreadable') AS problem
FROM (SELECT 'tenant' AS table_name, tenant_id AS row_id, to_date AS raw_text
      FROM dated_tenant WHERE moved_out IS NULL
      UNION ALL SELECT 'sm_bill', sm_bill_id, payment_due_date FROM dated_bill WHERE due IS NULL)
WHERE raw_text IS NOT NULL
