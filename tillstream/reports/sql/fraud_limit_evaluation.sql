-- uses: payments
SELECT DISTINCT fraud_limit,
       count(*) OVER at_or_above AS flagged_count,
       count(*) FILTER (is_fraud) OVER at_or_above AS caught_count,
       caught_count / flagged_count AS precision_rate,
       caught_count / nullif(count(*) FILTER (is_fraud) OVER (), 0) AS recall_rate
FROM (SELECT max(fraud_score) AS fraud_limit, bool_or(is_fraud) AS is_fraud
      FROM payments JOIN fraud_labels USING (payment_id)
      WHERE is_fraud IS NOT NULL
      GROUP BY payment_id)
WINDOW at_or_above AS (ORDER BY fraud_limit DESC)
