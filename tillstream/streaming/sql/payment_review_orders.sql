-- The columns that the review desk receives.
-- uses: decisions
SELECT order_id, customer_id, customer_name, customer_email, payment_id, payment_status,
       expected_amount, paid_amount, fraud_score, failure_reason, decision, next_action
FROM decisions
WHERE NOT is_fulfillment_ready
