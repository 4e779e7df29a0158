SELECT event_kind, event_id, count(*) AS delivery_count, count(DISTINCT content) AS version_count,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000 AS spread_ms
FROM (SELECT 'checkout' AS event_kind, event_id, received_at,
             to_json(struct_pack(*COLUMNS(* EXCLUDE (received_at)))) AS content
      FROM checkout_events
      UNION ALL
      SELECT 'payment', event_id, received_at,
             to_json(struct_pack(*COLUMNS(* EXCLUDE (received_at))))
      FROM payment_events)
WHERE event_id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 2
