-- uses: checkouts
SELECT * EXCLUDE (received_at, row_no) FROM checkouts
