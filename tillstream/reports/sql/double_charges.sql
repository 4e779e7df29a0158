-- uses: decisions
SELECT order_id, currency, count(*) AS charge_count,
       sum(charged::VARCHAR::DECIMAL(38, 18))::DOUBLE AS charged_amount,
       max(due) AS expected_amount,
       greatest(round(sum(charged::VARCHAR::DECIMAL(38, 18)) - max(due)::VARCHAR::DECIMAL(38, 18),
                      2)::DOUBLE, 0) AS excess_amount
FROM (SELECT order_id, order_currency AS currency, payment_id, max(paid_amount) AS charged,
             max(expected_amount) AS due
      FROM decisions
      WHERE NOT not_authorized AND NOT currency_differs
      GROUP BY ALL)
GROUP BY 1, 2
HAVING count(*) >= 2
