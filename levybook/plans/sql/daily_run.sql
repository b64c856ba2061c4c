-- The control totals of the run for the example run date.
-- uses: daily_run_restart
SELECT * FROM daily_run_restart WHERE week_date = DATE '2023-11-19'
