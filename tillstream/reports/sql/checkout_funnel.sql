-- uses: checkouts, decisions
SELECT c.sales_channel, c.customer_tier, c.order_value_band,
       count(DISTINCT c.order_id) AS checked_out,
       count(DISTINCT d.order_id) AS payment_seen,
       count(DISTINCT d.order_id) FILTER (NOT not_authorized) AS authorized,
       count(DISTINCT d.order_id) FILTER (is_fulfillment_ready) AS ready,
       ready / checked_out AS conversion_rate
FROM checkouts c LEFT JOIN decisions d ON d.checkout_row = c.row_no
GROUP BY 1, 2, 3
