-- uses: checkouts
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS checkout_count, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS unit_count
FROM (SELECT *, count(*) FILTER (pause > 1800000)
                    OVER (PARTITION BY customer_id ORDER BY event_ts) AS session_no
      FROM (SELECT *, event_ts - lag(event_ts)
                          OVER (PARTITION BY customer_id ORDER BY event_ts) AS pause
            FROM checkouts))
GROUP BY customer_id, session_no
