-- uses: checkouts, decisions
SELECT event_id, order_id, customer_id, expected_amount, currency, event_ts AS checkout_ts,
       event_ts + 600000 AS deadline_ts
FROM checkouts
WHERE row_no NOT IN (SELECT checkout_row FROM decisions)
