-- uses: judged_checkouts
SELECT * EXCLUDE (received_at, is_readable, is_valid)
FROM judged_checkouts
WHERE is_readable AND NOT is_valid
