-- uses: judged_payments
SELECT * EXCLUDE (received_at, is_readable, is_valid)
FROM judged_payments
WHERE is_readable AND NOT is_valid
