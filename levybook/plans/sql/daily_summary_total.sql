-- The overall summary of the example run date.
-- uses: two_day_summary_total
SELECT * FROM two_day_summary_total WHERE week_date = DATE '2023-11-19'
