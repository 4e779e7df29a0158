-- uses: decisions, payment_outcomes_5_minute
SELECT *
FROM payment_outcomes_5_minute
JOIN (SELECT window_start, shipping_city, decision, min(load_no) AS first_load,
             max(load_no) AS last_load, arg_min(pairs, load_no) AS first_count
      FROM (SELECT window_start, shipping_city, decision, load_no, count(*) AS pairs
            FROM decisions GROUP BY ALL)
      GROUP BY ALL) USING (window_start, shipping_city, decision)
