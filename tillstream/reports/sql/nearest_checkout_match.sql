-- uses: decisions
SELECT order_id, checkout_event_id, payment_event_id, checkout_ts, payment_ts,
       expected_amount, paid_amount, decision,
       count(*) OVER (PARTITION BY payment_row) AS candidate_count
FROM decisions
QUALIFY 1 = row_number() OVER (
    PARTITION BY payment_row
    ORDER BY abs(payment_latency_ms), checkout_ts, expected_amount, order_currency,
             checkout_event_id)
