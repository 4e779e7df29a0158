SELECT event_kind, field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(*) FILTER (is_double AND NOT isfinite(try_cast(value AS DOUBLE))) AS non_finite_count,
       count(DISTINCT if(is_double AND value IN ('-0.0', '-nan'), value[2:], value))
           AS distinct_count
FROM (SELECT *,
             field_name IN ('unit_price', 'discount_amount', 'amount', 'fraud_score') AS is_double
      FROM (SELECT 'checkout' AS event_kind, *
            FROM (SELECT COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM checkout_events)
                 UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
            UNION ALL
            SELECT 'payment', *
            FROM (SELECT COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM payment_events)
                 UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))))
GROUP BY 1, 2
