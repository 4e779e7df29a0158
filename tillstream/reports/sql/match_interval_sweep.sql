-- uses: pairs_at_any_distance
SELECT interval_minutes, count(order_id) AS pair_count,
       count(DISTINCT checkout_row) AS paired_checkouts,
       count(DISTINCT payment_row) AS paired_payments,
       count(DISTINCT order_id) FILTER (is_fulfillment_ready) AS ready_orders
FROM (SELECT unnest([1, 2, 5, 10, 15, 30, 60]) AS interval_minutes)
LEFT JOIN pairs_at_any_distance ON abs(payment_latency_ms) <= 60000 * interval_minutes
GROUP BY 1
