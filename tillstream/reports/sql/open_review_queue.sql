-- uses: decisions
SELECT *,
       row_number() OVER (PARTITION BY next_action ORDER BY waiting_since, order_id)
           AS queue_position
FROM (SELECT order_id, payment_id, decision, next_action, expected_amount,
             min(decision_ts) OVER (PARTITION BY order_id) AS waiting_since,
             count(*) OVER (PARTITION BY order_id) AS review_count
      FROM decisions
      WHERE order_id NOT IN (SELECT order_id FROM decisions WHERE is_fulfillment_ready)
      QUALIFY 1 = row_number() OVER (
          PARTITION BY order_id ORDER BY payment_ts DESC, payment_id, decision, expected_amount))
