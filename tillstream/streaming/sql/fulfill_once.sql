-- uses: decisions
SELECT order_id, decision_ts AS released_ts, payment_id, paid_amount, order_currency AS currency,
       customer_id, product_id, category, quantity, shipping_city
FROM decisions
WHERE is_fulfillment_ready
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY decision_ts, payment_id, paid_amount, order_currency, customer_id, product_id,
             category, quantity, shipping_city)
