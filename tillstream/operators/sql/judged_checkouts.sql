-- Every checkout row with whether it is readable and the first rule that it breaks.
SELECT *,
       coalesce(event_ts BETWEEN 0 AND 253370764799999, false)
           AND coalesce(isfinite(unit_price), true)
           AND coalesce(isfinite(discount_amount), true) AS is_readable,
       CASE WHEN order_id IS NULL THEN 'MISSING_ORDER_ID'
            WHEN customer_id IS NULL THEN 'MISSING_CUSTOMER_ID'
            WHEN (quantity > 0) IS NOT TRUE THEN 'INVALID_QUANTITY'
            WHEN (unit_price > 0) IS NOT TRUE THEN 'INVALID_UNIT_PRICE'
            WHEN (discount_amount >= 0) IS NOT TRUE THEN 'INVALID_DISCOUNT'
            WHEN discount_amount >= quantity * unit_price THEN 'DISCOUNT_EXCEEDS_SUBTOTAL'
            WHEN currency IS NULL THEN 'MISSING_CURRENCY'
       END AS rejection_reason,
       is_readable AND rejection_reason IS NULL AS is_valid
FROM checkout_events
