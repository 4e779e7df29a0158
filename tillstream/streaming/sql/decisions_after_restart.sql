-- uses: decisions
SELECT order_id, checkout_event_id, payment_event_id, checkout_ts, payment_ts,
       expected_amount, paid_amount, decision, if(decision_ts < 1709649750000, 1, 2) AS run_no
FROM decisions
