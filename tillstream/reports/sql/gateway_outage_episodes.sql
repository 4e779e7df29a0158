-- uses: payments
WITH placed AS (
    SELECT *, event_ts // 300000 AS window_no, payment_status = 'FAILED' AS is_failed
    FROM payments
    WHERE gateway IS NOT NULL
),
bad AS (
    SELECT gateway, window_no,
           window_no - row_number() OVER (PARTITION BY gateway ORDER BY window_no) AS episode
    FROM placed
    GROUP BY gateway, window_no
    HAVING count(*) >= 3 AND 2 * count(*) FILTER (is_failed) >= count(*)
)
SELECT gateway, min(window_no) * 300000 AS episode_start,
       (max(window_no) + 1) * 300000 AS episode_end, count(*) AS payment_count,
       count(*) FILTER (is_failed) AS failed_count,
       count(DISTINCT order_id) FILTER (is_failed) AS affected_orders
FROM bad JOIN placed USING (gateway, window_no)
GROUP BY gateway, episode
