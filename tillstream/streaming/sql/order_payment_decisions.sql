-- uses: decisions_backfill
SELECT * EXCLUDE (decision_date) FROM decisions_backfill
