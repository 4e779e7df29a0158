-- uses: fulfill_once
SELECT product_id, release_date, product_name, order_count, unit_count,
       sum(unit_count) OVER (PARTITION BY product_id ORDER BY release_date)::BIGINT AS units_to_date
FROM (SELECT product_id, epoch_ms(released_ts + 19800000)::DATE AS release_date,
             count(*) AS order_count, sum(quantity)::BIGINT AS unit_count
      FROM fulfill_once GROUP BY ALL)
LEFT JOIN product_catalog USING (product_id)
