-- uses: decisions, payment_outcomes_5_minute
SELECT 1 AS snapshot_no, window_start, window_end, shipping_city, decision,
       count(*) AS order_count,
       round(sum(paid_amount::VARCHAR::DECIMAL(38, 18)), 2)::DOUBLE AS total_payment_amount,
       ((floor(2000 * sum(fraud_score::VARCHAR::DECIMAL(38, 18)))::BIGINT + order_count)
           // (2 * nullif(order_count, 0))) / 1000 AS average_fraud_score
FROM decisions
WHERE shipping_city IS NOT NULL AND decision_ts < 1709649750000
GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 2, * FROM payment_outcomes_5_minute
