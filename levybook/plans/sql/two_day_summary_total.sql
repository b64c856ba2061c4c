-- The overall summaries of the example run date and the day before, with or without bookings.
-- uses: backfill_summary_total
WITH merchant_rows AS (
    SELECT unnest(['POS_MERCHANT', 'WEB_MERCHANT']) AS category, week_date
    FROM (VALUES (DATE '2023-11-18'), (DATE '2023-11-19')) AS days(week_date)
)
SELECT category, count_txn, volume_txn, week_date
FROM backfill_summary_total
FULL JOIN merchant_rows USING (category, week_date)
WHERE week_date IN (SELECT week_date FROM merchant_rows)
