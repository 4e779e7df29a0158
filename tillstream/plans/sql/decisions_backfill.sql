-- uses: decisions
SELECT * EXCLUDE (unit_price, discount_amount, checkout_arrival, checkout_row, payment_arrival,
                  payment_row, decision_ts, received_at, not_authorized, currency_differs,
                  amount_differs, high_risk, next_action, window_start, window_end, load_no)
FROM decisions
