-- The steps from each date's number of detail rows to its number in the state report.
-- uses: backfill_detail, backfill_state_report, local_accounts, customer_records
WITH owned AS (
    FROM backfill_detail JOIN local_accounts ON account_no = receiving_bank_account_number
),
counted(week_date, step, n) AS (
    SELECT week_date, 'detail', 1 FROM owned
    UNION ALL SELECT week_date, 'known', 1 FROM owned SEMI JOIN customer_records USING (customer_id)
    UNION ALL SELECT week_date, 'joined', 1 FROM owned JOIN customer_records USING (customer_id)
    UNION ALL SELECT datee, 'report', transaction_count FROM backfill_state_report
)
SELECT
    week_date,
    count(*) FILTER (step = 'detail') AS receipts,
    CAST(sum(if(step = 'report', n, 0)) AS BIGINT) AS reported,
    receipts - count(*) FILTER (step = 'known') AS without_record,
    count(*) FILTER (step = 'joined') - count(*) FILTER (step = 'known') AS repeated_records,
    reported - count(*) FILTER (step = 'joined') AS repeated_branches
FROM counted
GROUP BY week_date
