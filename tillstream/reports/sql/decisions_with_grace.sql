-- uses: decision_lateness
SELECT order_id, checkout_event_id, payment_event_id, checkout_ts, payment_ts,
       expected_amount, paid_amount, decision, lateness_ms > 0 AS out_of_order
FROM decision_lateness
WHERE lateness_ms <= 120000
