-- uses: checkouts
SELECT shipping_city,
       first(shipping_city) OVER (city ORDER BY checkout_count DESC, shipping_city)
           AS usual_spelling,
       checkout_count,
       sum(checkout_count) OVER city::BIGINT AS city_checkout_count
FROM (SELECT shipping_city, count(*) AS checkout_count FROM checkouts GROUP BY ALL)
WINDOW city AS (PARTITION BY lower(trim(shipping_city, ' ')))
QUALIFY shipping_city <> usual_spelling
