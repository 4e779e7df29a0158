-- The valid payments, standardized, with their arrival and a number for each row.
-- uses: judged_payments
SELECT * EXCLUDE (is_readable, rejection_reason, is_valid)
         REPLACE (upper(payment_method) AS payment_method, upper(payment_status) AS payment_status,
                  upper(currency) AS currency, upper(gateway) AS gateway),
       row_number() OVER () AS row_no
FROM judged_payments
WHERE is_valid
