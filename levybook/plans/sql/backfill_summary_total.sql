-- Receipts and levy per business date and category, with the merchants' settlements.
-- uses: backfill_summary_by_date, merchant_totals
SELECT * FROM merchant_totals
UNION ALL
SELECT
    category,
    CAST(sum(count_txn) AS DECIMAL(32, 6)),
    CAST(sum(volume_txn) AS DECIMAL(28, 2)),
    week_date
FROM backfill_summary_by_date
GROUP BY ALL
