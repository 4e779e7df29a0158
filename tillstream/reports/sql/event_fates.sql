-- Every row of both feeds with whether it is readable, valid and paired.
-- uses: judged_checkouts, judged_payments
WITH events AS (
    SELECT 'checkout' AS event_kind, event_id, order_id, event_ts, received_at,
           is_readable, is_valid
    FROM judged_checkouts
    UNION ALL
    SELECT 'payment', event_id, order_id, event_ts, received_at, is_readable, is_valid
    FROM judged_payments
)
SELECT e.*,
       (SELECT bool_or(o.is_valid) FROM events o
        WHERE o.order_id = e.order_id AND o.event_kind = e.other_kind) AS has_valid_counterpart,
       e.is_valid AND EXISTS (
           SELECT 1 FROM events o
           WHERE o.order_id = e.order_id AND o.event_kind = e.other_kind AND o.is_valid
             AND abs(o.event_ts::HUGEINT - e.event_ts) <= 600000) AS is_paired
FROM (SELECT *, if(event_kind = 'checkout', 'payment', 'checkout') AS other_kind FROM events) e
