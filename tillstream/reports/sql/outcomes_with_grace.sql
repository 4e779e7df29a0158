-- uses: decisions
SELECT window_start, window_end, shipping_city, decision,
       count(*) FILTER (in_time) AS order_count,
       round(sum(paid_amount::VARCHAR::DECIMAL(38, 18)) FILTER (in_time), 2)::DOUBLE
           AS total_payment_amount,
       ((floor(2000 * sum(fraud_score::VARCHAR::DECIMAL(38, 18)) FILTER (in_time))::BIGINT
           + order_count) // (2 * nullif(order_count, 0))) / 1000 AS average_fraud_score,
       count(*) FILTER (NOT in_time) AS missed_count
FROM (SELECT *, coalesce(max(decision_ts) OVER earlier < window_end + 120000, true) AS in_time
      FROM decisions
      WINDOW earlier AS (ORDER BY epoch_us(received_at)
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE shipping_city IS NOT NULL
GROUP BY 1, 2, 3, 4
