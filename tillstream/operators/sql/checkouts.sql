-- The valid checkouts, standardized, with their arrival and a number for each row.
-- uses: judged_checkouts
SELECT * EXCLUDE (is_readable, rejection_reason, is_valid, net)
         REPLACE (upper(customer_tier) AS customer_tier, upper(category) AS category,
                  upper(currency) AS currency, upper(sales_channel) AS sales_channel),
       round(net::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS expected_amount,
       CASE WHEN net >= 20000 THEN 'HIGH' WHEN net >= 5000 THEN 'MEDIUM' ELSE 'STANDARD' END
           AS order_value_band,
       row_number() OVER () AS row_no
FROM (SELECT *, quantity * unit_price - discount_amount AS net FROM judged_checkouts WHERE is_valid)
