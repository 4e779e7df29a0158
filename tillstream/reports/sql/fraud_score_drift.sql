-- uses: payments
WITH dated AS (SELECT *, epoch_ms(event_ts + 19800000)::DATE AS payment_date FROM payments),
days AS (
    SELECT gateway, payment_date, count(*) AS payment_count, avg(fraud_score) AS mean_score,
           avg((fraud_score >= 0.8)::INTEGER) AS high_risk_share,
           lag(payment_date) OVER (PARTITION BY gateway ORDER BY payment_date) AS previous_date
    FROM dated
    GROUP BY gateway, payment_date
),
gaps AS (
    SELECT d.*, p.payment_date = d.payment_date AS is_own,
           count(*) FILTER (is_own) OVER at_most / d.payment_count
               - count(*) FILTER (NOT is_own) OVER at_most
                 / nullif(count(*) FILTER (NOT is_own) OVER both_days, 0) AS gap
    FROM days d
    JOIN dated p
      ON p.gateway IS NOT DISTINCT FROM d.gateway
     AND p.payment_date IN (d.payment_date, d.previous_date)
    WINDOW both_days AS (PARTITION BY d.gateway, d.payment_date),
           at_most AS (PARTITION BY d.gateway, d.payment_date ORDER BY fraud_score)
)
SELECT * EXCLUDE (is_own, gap), max(abs(gap)) AS drift FROM gaps GROUP BY ALL
