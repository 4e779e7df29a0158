-- The columns that the warehouse receives.
-- uses: decisions
SELECT order_id, customer_id, customer_name, customer_email, product_id, product_name, quantity,
       paid_amount, payment_id, payment_method, shipping_city, order_value_band,
       checkout_time_ist, payment_time_ist, payment_latency_ms, next_action
FROM decisions
WHERE is_fulfillment_ready
