-- The state report of every business date.
-- uses: backfill_detail, local_accounts, customer_records, branches
SELECT
    week_date AS datee,
    coalesce(branches.state, 'NA') AS state,
    count(corp_id) AS corporate,
    count(*) - count(corp_id) AS individual,
    count(*) AS transaction_count,
    50 * count(*) AS cumulative_amount_charged
FROM backfill_detail
JOIN local_accounts ON account_no = receiving_bank_account_number
JOIN customer_records USING (customer_id)
LEFT JOIN branches USING (sol_id)
GROUP BY ALL
