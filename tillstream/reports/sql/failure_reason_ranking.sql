-- uses: payments
SELECT *,
       failed_payments / sum(failed_payments) OVER (PARTITION BY gateway) AS failure_share,
       rank() OVER (PARTITION BY gateway ORDER BY failed_payments DESC)::INTEGER AS reason_rank
FROM (SELECT gateway,
             coalesce(nullif(upper(trim(split_part(failure_reason, ':', 1), ' ')), ''), 'UNKNOWN')
                 AS reason_code,
             count(DISTINCT payment_id) AS failed_payments
      FROM payments
      WHERE payment_status = 'FAILED'
      GROUP BY ALL)
