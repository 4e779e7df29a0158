-- uses: checkouts
SELECT *
FROM (SELECT event_id, order_id, product_id, customer_tier, currency, quantity, unit_price,
             list_price, discount_amount,
             round(quantity * unit_price::VARCHAR::DECIMAL(24, 12) * CASE customer_tier
                       WHEN 'STANDARD' THEN 0.00 WHEN 'SILVER' THEN 0.05 WHEN 'GOLD' THEN 0.10
                   END, 2)::DOUBLE AS due_discount,
             CASE WHEN list_price IS NULL THEN 'UNKNOWN_PRODUCT'
                  WHEN currency = 'INR' AND unit_price <> list_price THEN 'PRICE_DIFFERS'
                  WHEN due_discount IS NULL THEN 'UNKNOWN_TIER'
                  WHEN discount_amount <> due_discount THEN 'DISCOUNT_DIFFERS'
             END AS finding
      FROM checkouts LEFT JOIN product_catalog USING (product_id))
WHERE finding IS NOT NULL
