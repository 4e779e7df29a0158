-- uses: payments
WITH failed AS (SELECT * FROM payments WHERE payment_status = 'FAILED'),
recoveries AS (
    SELECT f.order_id, first_failed_ts, min(a.event_ts) AS recovered_ts
    FROM (SELECT order_id, min(event_ts) AS first_failed_ts FROM failed GROUP BY ALL) f
    LEFT JOIN payments a
      ON a.order_id = f.order_id AND a.payment_status = 'AUTHORIZED'
     AND a.event_ts > first_failed_ts
    GROUP BY ALL
)
SELECT order_id, first_failed_ts, recovered_ts, recovered_ts - first_failed_ts AS recovery_ms,
       count(DISTINCT payment_id) AS failed_attempts
FROM recoveries JOIN failed USING (order_id)
WHERE coalesce(event_ts < recovered_ts, true)
GROUP BY ALL
