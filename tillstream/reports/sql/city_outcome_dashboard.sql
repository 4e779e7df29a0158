-- uses: decisions
WITH days AS (
    SELECT decision_date, shipping_city,
           count(*) FILTER (is_fulfillment_ready) AS ready_count,
           count(*) FILTER (decision = 'PAYMENT_NOT_AUTHORIZED') AS not_authorized_count,
           count(*) FILTER (decision = 'CURRENCY_MISMATCH') AS currency_mismatch_count,
           count(*) FILTER (decision = 'AMOUNT_MISMATCH') AS amount_mismatch_count,
           count(*) FILTER (decision = 'HIGH_FRAUD_RISK') AS high_risk_count,
           ready_count / count(*) AS ready_share,
           avg(fraud_score) AS mean_fraud_score
    FROM decisions
    WHERE shipping_city IS NOT NULL
    GROUP BY 1, 2
)
SELECT today.*, yesterday.ready_share AS previous_ready_share
FROM days today
LEFT JOIN days yesterday
  ON yesterday.shipping_city = today.shipping_city
 AND yesterday.decision_date = today.decision_date - 1
