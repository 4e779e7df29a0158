-- uses: event_fates
SELECT event_kind, epoch_ms(epoch_ms(received_at) + 19800000)::DATE AS arrival_date,
       count(*) AS received_rows,
       count(*) FILTER (NOT is_readable) AS unreadable_rows,
       count(*) FILTER (is_readable AND NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND NOT is_paired) AS unpaired_rows,
       count(*) FILTER (is_paired) AS paired_rows
FROM event_fates
GROUP BY 1, 2
