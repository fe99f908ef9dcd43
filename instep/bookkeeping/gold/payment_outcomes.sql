WITH method AS (
    SELECT pay_method, avg((paid_on > due_on)::INT) AS late_share
    FROM installment WHERE due_on < '2024-05-01' GROUP BY ALL
)
SELECT invoice_id, installment_no, paid_on > due_on AS late, coalesce(late_share, 0) AS method_share
FROM installment i LEFT JOIN method m ON i.pay_method IS NOT DISTINCT FROM m.pay_method
WHERE due_on >= '2024-05-01'
