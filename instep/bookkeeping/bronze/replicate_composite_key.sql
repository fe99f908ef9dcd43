SELECT invoice_id, installment_no, due_on, amount, pay_method, paid_on, _operation,
    if(_commit_timestamp < '2024-04-01', 1, 2) AS run_no
FROM installment
