SELECT c.invoice_id, c.installment_no, c._commit_version, c._commit_timestamp AS child_commit,
    min(p._commit_timestamp) AS parent_commit
FROM installment_changes c
LEFT JOIN invoice_changes p ON p.invoice_id = c.invoice_id AND p._change_type = 'insert'
    AND p._commit_timestamp BETWEEN c._commit_timestamp - INTERVAL 1 HOUR AND c._commit_timestamp + INTERVAL 1 HOUR
WHERE c._change_type = 'insert'
GROUP BY ALL
