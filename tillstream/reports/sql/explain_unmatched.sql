-- uses: event_fates
SELECT event_kind, event_id, order_id, event_ts,
       CASE WHEN NOT is_valid THEN 'INVALID'
            WHEN has_valid_counterpart IS NULL THEN 'NO_COUNTERPART'
            WHEN NOT has_valid_counterpart THEN 'COUNTERPART_INVALID'
            ELSE 'OUTSIDE_INTERVAL'
       END AS explanation
FROM event_fates
WHERE NOT is_paired
