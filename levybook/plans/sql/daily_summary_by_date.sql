-- The summary by category and original date of the example run date.
-- uses: backfill_summary_by_date
SELECT * FROM backfill_summary_by_date WHERE week_date = DATE '2023-11-19'
