-- uses: decisions
SELECT not_authorized, currency_differs, amount_differs, high_risk, decision,
       count(*) AS pair_count, count(DISTINCT order_id) AS order_count
FROM decisions
GROUP BY ALL
