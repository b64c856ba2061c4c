-- Receipts and levy per business date, category and original date.
-- uses: classified_receipts
SELECT category, count(*) AS count_txn, 50 * count(*) AS volume_txn, date_of_transaction, week_date
FROM classified_receipts
GROUP BY ALL
