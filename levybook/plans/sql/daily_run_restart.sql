-- The control totals of one clean run for the example run date and one for the day before.
-- uses: charge_pairs, origin_links, backfill_detail, backfill_state_report
-- uses: backfill_summary_by_date, two_day_summary_total
WITH written(week_date, output, money) AS (
    SELECT cr_tran_date, 'pairs', cr_tran_amt FROM charge_pairs
    UNION ALL SELECT run_date, 'links', NULL FROM origin_links
    UNION ALL SELECT week_date, 'detail', amount FROM backfill_detail
    UNION ALL SELECT datee, 'state_report', cumulative_amount_charged FROM backfill_state_report
    UNION ALL SELECT week_date, 'summary_by_date', volume_txn FROM backfill_summary_by_date
    UNION ALL SELECT week_date, 'summary_total', volume_txn FROM two_day_summary_total
),
expected AS (
    SELECT DISTINCT
        week_date,
        unnest(['pairs', 'links', 'detail', 'state_report', 'summary_by_date', 'summary_total'])
            AS output
    FROM two_day_summary_total
)
SELECT
    week_date,
    output,
    count(written.output) AS row_count,
    CAST(sum(money) AS DECIMAL(28, 2)) AS total
FROM expected
LEFT JOIN written USING (week_date, output)
GROUP BY ALL
