-- uses: event_lateness, decision_lateness
SELECT grace_seconds,
       (SELECT count(*) FROM event_lateness
        WHERE event_kind = 'checkout' AND lateness_ms > 1000 * grace_seconds) AS late_checkouts,
       (SELECT count(*) FROM event_lateness
        WHERE event_kind = 'payment' AND lateness_ms > 1000 * grace_seconds) AS late_payments,
       (SELECT count(*) FROM decision_lateness
        WHERE lateness_ms <= 1000 * grace_seconds) AS kept_pairs,
       (SELECT count(*) FROM decision_lateness
        WHERE lateness_ms > 1000 * grace_seconds) AS lost_pairs,
       (SELECT count(*)
        FROM (SELECT min(lateness_ms) AS needed FROM decision_lateness
              WHERE is_fulfillment_ready GROUP BY order_id)
        WHERE needed > 1000 * grace_seconds) AS lost_ready_orders
FROM (SELECT unnest([0, 30, 120, 300, 720, 3600]) AS grace_seconds)
