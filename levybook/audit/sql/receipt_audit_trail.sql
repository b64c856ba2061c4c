-- Each reported receipt with the charges, levy accounts and log rows behind it.
-- uses: logged_pairs, backfill_detail, receipt_attempts
WITH failures AS (
    SELECT foracid, tran_date, tran_id, part_tran_srl_num, count(*) AS failed
    FROM (SELECT DISTINCT * FROM receipt_attempts WHERE coll_flg IS DISTINCT FROM 'Y')
    GROUP BY ALL
),
matches AS (SELECT * REPLACE (CAST(tran_date AS DATE) AS tran_date) FROM logged_pairs),
detail AS (
    SELECT
        *,
        week_date AS cr_tran_date,
        receiving_bank_account_number AS foracid,
        date_of_transaction AS tran_date
    FROM backfill_detail
)
SELECT
    week_date, receiving_bank_account_number, date_of_transaction, tran_id, part_tran_srl_num,
    dr_tran_id AS charge_tran_id,
    amount,
    list_sort(list(DISTINCT dr_part_tran_srl_num)) AS debit_legs,
    list_sort(list(DISTINCT cr_account)) AS levy_accounts,
    min(dr_pstd_date) AS charged_at,
    min(coll_date) AS logged_at,
    coalesce(failed, 0) AS failed_attempts
FROM detail
JOIN matches USING (cr_tran_date, foracid, tran_date, tran_id, part_tran_srl_num)
LEFT JOIN failures USING (foracid, tran_date, tran_id, part_tran_srl_num)
GROUP BY ALL
