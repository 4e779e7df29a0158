-- uses: payments
SELECT * EXCLUDE (received_at, row_no) FROM payments
