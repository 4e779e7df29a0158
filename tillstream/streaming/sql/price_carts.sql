SELECT event_id, order_id, tier AS customer_tier, product_id, product_name, category, quantity,
       list_price AS unit_price,
       round(subtotal * rate, 2)::DOUBLE AS discount_amount,
       round(subtotal - round(subtotal * rate, 2), 2)::DOUBLE AS expected_amount,
       pricing_error
FROM (SELECT *, upper(customer_tier) AS tier,
             CASE tier WHEN 'STANDARD' THEN 0.00 WHEN 'SILVER' THEN 0.05 WHEN 'GOLD' THEN 0.10 END
                 AS rate,
             CASE WHEN list_price IS NULL THEN 'UNKNOWN_PRODUCT'
                  WHEN rate IS NULL THEN 'UNKNOWN_TIER'
                  WHEN (quantity > 0) IS NOT TRUE THEN 'INVALID_QUANTITY'
             END AS pricing_error,
             if(pricing_error IS NULL, quantity * list_price::VARCHAR::DECIMAL(24, 12), NULL)
                 AS subtotal
      FROM cart_requests LEFT JOIN product_catalog USING (product_id))
