-- The accounts that have received what they owe since their last failed attempt.
-- uses: receipt_attempts, confirmed_attempts, local_accounts, live_legs
WITH debts AS (
    SELECT
        foracid AS account_no,
        50 * count(DISTINCT (tran_date, tran_id, part_tran_srl_num)) AS levy_due,
        max(coalesce(coll_date, tran_time)) AS last_attempt
    FROM receipt_attempts
    ANTI JOIN (FROM receipt_attempts WHERE coll_flg = 'Y')
        USING (foracid, tran_date, tran_id, part_tran_srl_num)
    ANTI JOIN confirmed_attempts USING (foracid, tran_date, tran_id, part_tran_srl_num)
    GROUP BY ALL
)
SELECT
    account_no, levy_due, last_attempt,
    CAST(sum(tran_amt) AS DECIMAL(28, 2)) AS received_since,
    max(pstd_date) AS last_received
FROM debts
JOIN local_accounts USING (account_no)
JOIN live_legs ON acid = internal_acid AND pstd_date > last_attempt
WHERE bank_id = 'NG' AND part_tran_type = 'C'
GROUP BY ALL
HAVING received_since >= levy_due
