-- uses: checkouts, payments
SELECT order_id, currency,
       coalesce(due, 0) AS due_amount,
       coalesce(authorized, 0)::DOUBLE AS authorized_amount,
       round(coalesce(authorized, 0) - due_amount::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS balance,
       CASE WHEN balance > 1 THEN 'OVERPAID' WHEN balance < -1 THEN 'UNDERPAID' ELSE 'SETTLED' END
           AS balance_state
FROM (SELECT order_id, currency,
             first(expected_amount ORDER BY event_ts DESC, expected_amount DESC) AS due
      FROM checkouts GROUP BY ALL)
FULL JOIN (SELECT order_id, currency, sum(charged::VARCHAR::DECIMAL(38, 18)) AS authorized
           FROM (SELECT order_id, currency, payment_id, max(amount) AS charged
                 FROM payments WHERE payment_status = 'AUTHORIZED' GROUP BY ALL)
           GROUP BY ALL) USING (order_id, currency)
