-- Every payment row with whether it is readable and the first rule that it breaks.
SELECT *,
       coalesce(event_ts BETWEEN 0 AND 253370764799999, false)
           AND coalesce(isfinite(amount), true)
           AND coalesce(isfinite(fraud_score), true) AS is_readable,
       CASE WHEN order_id IS NULL THEN 'MISSING_ORDER_ID'
            WHEN payment_id IS NULL THEN 'MISSING_PAYMENT_ID'
            WHEN (amount > 0) IS NOT TRUE THEN 'INVALID_AMOUNT'
            WHEN currency IS NULL THEN 'MISSING_CURRENCY'
            WHEN payment_status IS NULL THEN 'MISSING_STATUS'
            WHEN (fraud_score BETWEEN 0 AND 1) IS NOT TRUE THEN 'INVALID_FRAUD_SCORE'
       END AS rejection_reason,
       is_readable AND rejection_reason IS NULL AS is_valid
FROM payment_events
