-- The liable receipts and accounts at each threshold.
-- uses: liable_receipts
SELECT
    threshold,
    count(account_no) AS receipts,
    count(DISTINCT account_no) AS accounts,
    50 * count(account_no) AS levy
FROM (SELECT unnest([1000, 5000, 10000, 20000, 50000, 100000]) AS threshold)
LEFT JOIN liable_receipts ON amount >= threshold
GROUP BY ALL
