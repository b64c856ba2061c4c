-- The merchants' settlements per business date and channel.
-- uses: merchant_credits
WITH expected AS (
    SELECT DISTINCT tran_date, unnest(['POS_MERCHANT', 'WEB_MERCHANT']) AS category FROM htd
)
SELECT
    category,
    CAST(sum(tran_amt) * 0.02 AS DECIMAL(32, 6)) AS count_txn,
    CAST(sum(tran_amt) AS DECIMAL(28, 2)) AS volume_txn,
    tran_date AS week_date
FROM expected
LEFT JOIN merchant_credits USING (tran_date, category)
GROUP BY ALL
