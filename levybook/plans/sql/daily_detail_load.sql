-- The detail rows of the example run date.
-- uses: backfill_detail
SELECT * FROM backfill_detail WHERE week_date = DATE '2023-11-19'
