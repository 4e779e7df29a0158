-- The pairs within ten minutes, with their five-minute window and the load that completes them.
-- uses: pairs_at_any_distance
SELECT *,
       strftime(epoch_ms(checkout_ts + 19800000), '%Y-%m-%d %H:%M:%S') AS checkout_time_ist,
       strftime(epoch_ms(payment_ts + 19800000), '%Y-%m-%d %H:%M:%S') AS payment_time_ist,
       decision_ts // 300000 * 300000 AS window_start,
       window_start + 300000 AS window_end,
       1 + (received_at >= TIMESTAMPTZ '2024-03-05 14:42:30+00')::INTEGER
         + (received_at >= TIMESTAMPTZ '2024-03-08 14:42:30+00')::INTEGER AS load_no
FROM pairs_at_any_distance
WHERE abs(payment_latency_ms) <= 600000
