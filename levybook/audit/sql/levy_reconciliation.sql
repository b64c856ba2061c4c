-- Each business date's levy in the ledger, the detail and the state report.
-- uses: live_legs, core_accounts, backfill_detail, backfill_state_report
WITH amounts AS (
    SELECT
        run_date,
        (
            SELECT coalesce(sum(tran_amt), 0) FROM live_legs JOIN core_accounts USING (acid)
            WHERE is_levy AND part_tran_type = 'C' AND tran_date = run_date
        ) AS ledger_amount,
        (SELECT 50 * count(*) FROM backfill_detail WHERE week_date = run_date) AS detail_amount,
        (
            SELECT coalesce(sum(cumulative_amount_charged), 0)::BIGINT FROM backfill_state_report
            WHERE datee = run_date
        ) AS report_amount
    FROM (SELECT DISTINCT tran_date AS run_date FROM htd)
)
SELECT
    run_date,
    CAST(COLUMNS('_amount') AS DECIMAL(28, 2)),
    CAST(ledger_amount - detail_amount AS DECIMAL(28, 2)) AS ledger_gap,
    CAST(detail_amount - report_amount AS DECIMAL(28, 2)) AS report_gap,
    ledger_amount = detail_amount AND detail_amount = report_amount AS balanced
FROM amounts
