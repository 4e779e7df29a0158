-- uses: payments
SELECT gateway, window_start, window_start + 900000 AS window_end, count(*) AS payment_count,
       count(*) FILTER (payment_status = 'FAILED') AS failed_count,
       failed_count / payment_count AS failure_rate
FROM (SELECT *, (event_ts // 300000 - unnest([0, 1, 2])) * 300000 AS window_start FROM payments)
WHERE gateway IS NOT NULL
GROUP BY gateway, window_start
HAVING payment_count >= 5 AND 2 * failed_count >= payment_count
