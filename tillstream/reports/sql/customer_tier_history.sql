-- uses: checkouts
WITH tiered AS (
    SELECT *, list_position(['STANDARD', 'SILVER', 'GOLD'], customer_tier) AS level
    FROM checkouts
    WHERE level > 0
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
    FROM (SELECT *
          FROM (SELECT customer_id, event_ts AS valid_from, arg_max(customer_tier, level) AS tier
                FROM tiered GROUP BY ALL)
          QUALIFY tier IS DISTINCT FROM
                  lag(tier) OVER (PARTITION BY customer_id ORDER BY valid_from))
)
SELECT customer_id, valid_from, valid_to, tier AS customer_tier,
       count(DISTINCT order_id) AS order_count
FROM periods JOIN tiered USING (customer_id)
WHERE event_ts >= valid_from AND coalesce(event_ts < valid_to, true)
GROUP BY ALL
