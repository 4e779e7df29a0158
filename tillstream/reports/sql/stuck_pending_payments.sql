-- uses: payments
SELECT order_id, payment_id, min(event_ts) AS pending_since, count(*) AS notice_count
FROM (SELECT * FROM payments WHERE payment_status = 'PENDING')
ANTI JOIN (SELECT * FROM payments WHERE payment_status IN ('AUTHORIZED', 'FAILED', 'REVERSED'))
USING (order_id, payment_id)
GROUP BY ALL
