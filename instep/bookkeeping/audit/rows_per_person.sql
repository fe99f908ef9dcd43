WITH image AS (SELECT 'invoice' AS feed_name, person_id FROM invoice_feed
    UNION ALL SELECT 'voucher', person_id FROM voucher_feed)
SELECT feed_name, person_id, sum(count(*)) OVER (PARTITION BY feed_name)::BIGINT AS feed_rows, count(*) AS person_rows
FROM image
WHERE person_id IS NOT NULL
GROUP BY feed_name, person_id
