-- uses: payments
SELECT a.order_id, a.event_ts AS authorized_ts, min(f.event_ts) AS first_failed_ts,
       count(DISTINCT f.payment_id) AS failed_attempts, max(f.fraud_score) AS max_fraud_score
FROM (SELECT *, lag(event_ts, 1, -1) OVER (PARTITION BY order_id ORDER BY event_ts) AS previous_ts
      FROM (SELECT DISTINCT order_id, event_ts FROM payments WHERE payment_status = 'AUTHORIZED')) a
JOIN payments f
  ON f.order_id = a.order_id AND f.payment_status = 'FAILED'
 AND f.event_ts > a.previous_ts AND f.event_ts < a.event_ts
GROUP BY 1, 2
HAVING failed_attempts >= 3
