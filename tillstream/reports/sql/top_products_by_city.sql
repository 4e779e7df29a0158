-- uses: fulfill_once
SELECT shipping_city,
       row_number() OVER (PARTITION BY shipping_city ORDER BY unit_count DESC, product_id)::INTEGER
           AS product_rank,
       product_id, product_name, unit_count, order_count,
       unit_count / sum(unit_count) OVER (PARTITION BY shipping_city) AS unit_share
FROM (SELECT shipping_city, product_id, sum(quantity)::BIGINT AS unit_count, count(*) AS order_count
      FROM fulfill_once
      WHERE shipping_city IS NOT NULL AND product_id IS NOT NULL
      GROUP BY ALL)
LEFT JOIN product_catalog USING (product_id)
QUALIFY product_rank <= 5
