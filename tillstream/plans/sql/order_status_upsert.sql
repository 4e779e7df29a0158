-- uses: checkouts, payments, decisions
SELECT order_id,
       CASE WHEN order_id IN (SELECT order_id FROM decisions WHERE is_fulfillment_ready)
                THEN 'READY'
            WHEN order_id IN (SELECT order_id FROM decisions) THEN 'IN_REVIEW'
            WHEN payment_count = 0 THEN 'AWAITING_PAYMENT'
            WHEN checkout_count = 0 THEN 'AWAITING_CHECKOUT'
            ELSE 'OUTSIDE_INTERVAL'
       END AS order_status,
       checkout_count, payment_count, last_event_ts,
       1 + (last_arrival >= TIMESTAMPTZ '2024-03-05 14:42:30+00')::INTEGER
         + (last_arrival >= TIMESTAMPTZ '2024-03-08 14:42:30+00')::INTEGER AS last_load
FROM (SELECT order_id, count(*) FILTER (is_checkout) AS checkout_count,
             count(*) FILTER (NOT is_checkout) AS payment_count,
             max(event_ts) AS last_event_ts, max(received_at) AS last_arrival
      FROM (SELECT order_id, event_ts, received_at, true AS is_checkout FROM checkouts
            UNION ALL
            SELECT order_id, event_ts, received_at, false FROM payments)
      GROUP BY order_id)
