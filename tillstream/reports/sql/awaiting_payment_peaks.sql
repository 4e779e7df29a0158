-- The number of open waits can only peak where a window or a wait starts.
-- uses: checkouts, decisions
WITH waits AS (
    SELECT event_ts AS starts, event_ts // 300000 * 300000 AS window_start, paid_ts,
           coalesce(paid_ts, event_ts + 600000) AS ends
    FROM checkouts
    LEFT JOIN (SELECT checkout_row, min(payment_ts) AS paid_ts
               FROM decisions WHERE NOT not_authorized GROUP BY ALL) ON checkout_row = row_no
    WHERE ends > starts
),
levels AS (
    SELECT m.window_start, moment, count(*) AS waiting
    FROM (SELECT DISTINCT window_start, unnest([window_start, starts]) AS moment FROM waits) m
    JOIN waits ON starts <= moment AND moment < ends
    GROUP BY ALL
)
SELECT *
FROM (SELECT window_start, count(*) AS started_count, count(*) - count(paid_ts) AS timed_out_count
      FROM waits GROUP BY ALL)
JOIN (SELECT window_start, max(waiting) AS peak_waiting FROM levels GROUP BY ALL)
USING (window_start)
