-- uses: payments
SELECT ['gateway_method', 'gateway', 'method', 'total'][1 + grouping(gateway, payment_method)]
           AS breakdown,
       gateway, payment_method, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (payment_status = 'AUTHORIZED') AS authorized_count,
       count(*) FILTER (payment_status = 'FAILED') AS failed_count,
       count(*) FILTER (fraud_score >= 0.8) AS high_risk_count,
       authorized_count / payment_count AS authorization_rate,
       avg(fraud_score) AS mean_fraud_score
FROM payments
GROUP BY CUBE (gateway, payment_method)
HAVING count(*) > 0
