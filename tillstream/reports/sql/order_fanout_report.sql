-- uses: checkouts, payments, decisions
SELECT order_id, checkout_count, payment_count, decision_count, ready_count,
       ready_count BETWEEN 1 AND decision_count - 1 AS in_both_branches
FROM (SELECT order_id, count(*) AS decision_count,
             count(*) FILTER (is_fulfillment_ready) AS ready_count
      FROM decisions GROUP BY ALL)
JOIN (SELECT order_id, count(*) AS checkout_count FROM checkouts GROUP BY ALL) USING (order_id)
JOIN (SELECT order_id, count(*) AS payment_count FROM payments GROUP BY ALL) USING (order_id)
WHERE decision_count >= 2
