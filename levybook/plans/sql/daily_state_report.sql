-- The state report of the example run date.
-- uses: backfill_state_report
SELECT * FROM backfill_state_report WHERE datee = DATE '2023-11-19'
