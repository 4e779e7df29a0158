-- uses: checkouts
SELECT now.customer_id, now.event_ts, count(DISTINCT recent.order_id) AS recent_orders,
       min(recent.event_ts) AS first_recent_ts
FROM (SELECT DISTINCT customer_id, event_ts FROM checkouts) now
JOIN checkouts recent
  ON recent.customer_id = now.customer_id
 AND recent.event_ts BETWEEN now.event_ts - 600000 AND now.event_ts
GROUP BY 1, 2
HAVING recent_orders >= 5
