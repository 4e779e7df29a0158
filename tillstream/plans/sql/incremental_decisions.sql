-- uses: decisions
SELECT order_id, checkout_event_id, payment_event_id, checkout_ts, payment_ts,
       expected_amount, paid_amount, decision, load_no
FROM decisions
