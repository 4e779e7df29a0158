-- Every valid event with the greatest event time among its feed's strictly earlier arrivals.
-- uses: checkouts, payments
SELECT *,
       max(event_ts) OVER (PARTITION BY event_kind ORDER BY epoch_us(received_at)
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
       coalesce(stream_time - event_ts, 0) AS lateness_ms
FROM (SELECT 'checkout' AS event_kind, row_no, event_id, order_id, event_ts, received_at
      FROM checkouts
      UNION ALL
      SELECT 'payment', row_no, event_id, order_id, event_ts, received_at FROM payments)
