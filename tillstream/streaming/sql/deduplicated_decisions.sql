-- uses: checkouts, payments, decisions
SELECT order_id, checkout_event_id, payment_event_id, checkout_ts, payment_ts,
       expected_amount, paid_amount, decision
FROM decisions
WHERE checkout_row IN (
        SELECT row_no FROM checkouts
        QUALIFY event_id IS NULL OR 1 = row_number() OVER (
            PARTITION BY event_id
            ORDER BY received_at, event_ts, order_id, customer_id, customer_name, customer_email,
                     customer_tier, product_id, product_name, category, quantity, unit_price,
                     discount_amount, currency, shipping_city, sales_channel))
  AND payment_row IN (
        SELECT row_no FROM payments
        QUALIFY event_id IS NULL OR 1 = row_number() OVER (
            PARTITION BY event_id
            ORDER BY received_at, event_ts, order_id, payment_id, payment_method, payment_status,
                     amount, currency, gateway, fraud_score, failure_reason))
