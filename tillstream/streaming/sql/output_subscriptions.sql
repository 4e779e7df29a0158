-- uses: decisions
SELECT 'order_payment_decisions' AS output_name, order_id, payment_id, paid_amount,
       NULL::VARCHAR AS next_action
FROM decisions
UNION ALL
SELECT if(is_fulfillment_ready, 'fulfillment_ready_orders', 'payment_review_orders'),
       order_id, payment_id, paid_amount, next_action
FROM decisions
