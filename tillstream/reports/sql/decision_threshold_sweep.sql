-- uses: decisions
SELECT amount_tolerance, fraud_limit,
       count(*) FILTER (anew = 'READY_FOR_FULFILLMENT') AS ready_count,
       count(*) FILTER (anew <> 'READY_FOR_FULFILLMENT') AS review_count,
       count(*) FILTER (anew = 'AMOUNT_MISMATCH') AS amount_mismatch_count,
       count(*) FILTER (anew = 'HIGH_FRAUD_RISK') AS high_risk_count,
       count(*) FILTER (anew <> decision) AS changed_count
FROM (SELECT *,
             CASE WHEN decision IS NULL OR not_authorized OR currency_differs THEN decision
                  WHEN abs(expected_amount - paid_amount) > amount_tolerance THEN 'AMOUNT_MISMATCH'
                  WHEN fraud_score >= fraud_limit THEN 'HIGH_FRAUD_RISK'
                  ELSE 'READY_FOR_FULFILLMENT'
             END AS anew
      FROM (SELECT *, unnest([0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS fraud_limit
            FROM (SELECT unnest([0, 0.5, 1, 5, 50]::DOUBLE[]) AS amount_tolerance))
      LEFT JOIN decisions ON true)
GROUP BY 1, 2
