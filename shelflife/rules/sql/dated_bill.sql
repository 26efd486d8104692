-- Bills with their due date as a time, null unless the text names one exactly.
SELECT *,
       CASE WHEN regexp_full_match(payment_due_date,
                                   '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND payment_due_date NOT LIKE '0000%'
            THEN try_cast(payment_due_date AS TIMESTAMP) END AS due
FROM sm_bill
