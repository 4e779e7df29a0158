-- uses: fulfill_once, payments
SELECT order_id, payment_id, paid_amount, r.currency, released_ts, min(event_ts) AS reversed_ts
FROM fulfill_once r JOIN payments USING (order_id, payment_id)
WHERE payment_status = 'REVERSED'
GROUP BY ALL
