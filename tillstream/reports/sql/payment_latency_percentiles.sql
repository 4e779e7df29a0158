-- uses: decisions
SELECT payment_gateway, payment_method, pair_count, payment_first_count,
       sorted[1] AS min_ms,
       sorted[(50 * pair_count + 99) // 100] AS p50_ms,
       sorted[(90 * pair_count + 99) // 100] AS p90_ms,
       sorted[(99 * pair_count + 99) // 100] AS p99_ms,
       sorted[pair_count] AS max_ms
FROM (SELECT payment_gateway, payment_method, count(*) AS pair_count,
             count(*) FILTER (payment_latency_ms < 0) AS payment_first_count,
             list(payment_latency_ms ORDER BY payment_latency_ms) AS sorted
      FROM decisions
      GROUP BY ALL)
