-- uses: event_fates
SELECT event_kind, event_id, order_id, event_ts,
       ['SECONDS', 'MICROSECONDS', 'NANOSECONDS'][unit] AS sent_in,
       readings[unit]::BIGINT AS repaired_ts, is_valid AS passed_validation
FROM (SELECT *, list_position([abs(ms - arrival) <= 604800000 FOR ms IN readings], true) AS unit
      FROM (SELECT *, epoch_ms(received_at) AS arrival,
                   [event_ts::HUGEINT * 1000, event_ts // 1000, event_ts // 1000000] AS readings
            FROM event_fates))
WHERE unit > 0 AND abs(event_ts::HUGEINT - arrival) > 604800000
