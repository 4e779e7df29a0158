-- uses: fulfill_once
SELECT currency,
       (3 - bit_count(grouping(release_date, shipping_city, category)))::INTEGER AS depth,
       release_date, shipping_city, category,
       count(*) AS order_count, sum(quantity)::BIGINT AS unit_count, sum(paid_amount) AS revenue
FROM (SELECT *, epoch_ms(released_ts + 19800000)::DATE AS release_date FROM fulfill_once)
GROUP BY currency, ROLLUP (release_date, shipping_city, category)
