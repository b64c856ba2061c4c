-- Each customer's levied receipts per month.
-- uses: backfill_detail, local_accounts
SELECT
    customer_id,
    month_start,
    count(*) AS receipts,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS amount_received,
    max(amount) AS largest_receipt,
    50 * count(*) AS levy,
    CAST(50 * sum(count(*)) OVER this_year AS BIGINT) AS levy_year_to_date,
    list(DISTINCT account_no ORDER BY account_no) AS accounts
FROM (SELECT *, CAST(date_trunc('month', week_date) AS DATE) AS month_start FROM backfill_detail)
JOIN local_accounts ON account_no = receiving_bank_account_number
WHERE customer_id IS NOT NULL
GROUP BY customer_id, month_start
WINDOW this_year AS (PARTITION BY customer_id, year(month_start) ORDER BY month_start)
