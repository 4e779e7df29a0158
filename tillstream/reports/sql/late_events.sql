-- uses: event_lateness
SELECT event_kind, event_id, order_id, event_ts, stream_time, lateness_ms
FROM event_lateness
WHERE lateness_ms > 120000
