-- uses: checkouts, payments
SELECT lower(trim(c.order_id, ' ')) AS order_id, c.event_id AS checkout_event_id,
       p.event_id AS payment_event_id, c.event_ts AS checkout_ts, p.event_ts AS payment_ts,
       expected_amount, amount AS paid_amount,
       CASE WHEN payment_status <> 'AUTHORIZED' THEN 'PAYMENT_NOT_AUTHORIZED'
            WHEN c.currency <> p.currency THEN 'CURRENCY_MISMATCH'
            WHEN abs(expected_amount - amount) > 1 THEN 'AMOUNT_MISMATCH'
            WHEN fraud_score >= 0.8 THEN 'HIGH_FRAUD_RISK'
            ELSE 'READY_FOR_FULFILLMENT'
       END AS decision,
       c.order_id AS checkout_sent_id, p.order_id AS payment_sent_id
FROM checkouts c
JOIN payments p ON lower(trim(c.order_id, ' ')) = lower(trim(p.order_id, ' '))
WHERE c.order_id <> p.order_id AND abs(p.event_ts - c.event_ts) <= 600000
