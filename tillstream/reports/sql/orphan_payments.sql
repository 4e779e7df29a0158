-- uses: payments, pairs_at_any_distance
SELECT event_id, p.order_id, p.payment_id, event_ts, amount, currency,
       checkout_ts AS nearest_checkout_ts, payment_latency_ms AS gap_ms
FROM payments p
LEFT JOIN (SELECT * FROM pairs_at_any_distance
           QUALIFY 1 = row_number() OVER (PARTITION BY payment_row
                                          ORDER BY abs(payment_latency_ms), checkout_ts))
       ON payment_row = p.row_no
WHERE p.payment_status = 'AUTHORIZED' AND coalesce(abs(payment_latency_ms) > 600000, true)
