-- Every checkout with every payment of its order, and the decision that the two would get.
-- uses: checkouts, payments
SELECT *,
       payment_ts - checkout_ts AS payment_latency_ms,
       greatest(checkout_ts, payment_ts) AS decision_ts,
       epoch_ms(decision_ts + 19800000)::DATE AS decision_date,
       greatest(checkout_arrival, payment_arrival) AS received_at,
       payment_status <> 'AUTHORIZED' AS not_authorized,
       order_currency <> payment_currency AS currency_differs,
       abs(expected_amount - paid_amount) > 1 AS amount_differs,
       fraud_score >= 0.8 AS high_risk,
       CASE WHEN not_authorized THEN 'PAYMENT_NOT_AUTHORIZED'
            WHEN currency_differs THEN 'CURRENCY_MISMATCH'
            WHEN amount_differs THEN 'AMOUNT_MISMATCH'
            WHEN high_risk THEN 'HIGH_FRAUD_RISK'
            ELSE 'READY_FOR_FULFILLMENT'
       END AS decision,
       decision = 'READY_FOR_FULFILLMENT' AS is_fulfillment_ready,
       CASE decision
            WHEN 'PAYMENT_NOT_AUTHORIZED' THEN 'RETRY_OR_CONTACT_CUSTOMER'
            WHEN 'CURRENCY_MISMATCH' THEN 'VERIFY_CURRENCY'
            WHEN 'AMOUNT_MISMATCH' THEN 'VERIFY_ORDER_TOTAL'
            WHEN 'HIGH_FRAUD_RISK' THEN 'SEND_TO_FRAUD_TEAM'
            ELSE 'ALLOCATE_INVENTORY'
       END AS next_action
FROM (SELECT * RENAME (event_id AS checkout_event_id, event_ts AS checkout_ts,
                       currency AS order_currency, received_at AS checkout_arrival,
                       row_no AS checkout_row)
      FROM checkouts)
JOIN (SELECT * RENAME (event_id AS payment_event_id, event_ts AS payment_ts,
                       currency AS payment_currency, amount AS paid_amount,
                       gateway AS payment_gateway, received_at AS payment_arrival,
                       row_no AS payment_row)
      FROM payments) USING (order_id)
