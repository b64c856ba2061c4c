-- The posted levy credits that are in no pair, with the reason.
-- uses: ledger, core_accounts, charge_pairs
WITH posted AS (SELECT DISTINCT * FROM ledger WHERE pstd_flg = 'Y'),
debited AS (
    SELECT bank_id, tran_date, tran_id, count(*) AS legs, sum(tran_amt) AS amount
    FROM posted
    WHERE part_tran_type = 'D'
    GROUP BY ALL
)
SELECT
    bank_id, tran_date, tran_id, part_tran_srl_num, acid, tran_amt,
    if(legs IS NULL, 'NO_DEBIT', if(legs > 1 AND amount = tran_amt, 'LUMP_SUM', 'MISMATCH'))
        AS reason
FROM posted
JOIN core_accounts USING (acid)
LEFT JOIN debited USING (bank_id, tran_date, tran_id)
ANTI JOIN charge_pairs
    ON cr_tran_date = tran_date AND cr_tran_id = tran_id AND cr_tran_amt = tran_amt
    AND cr_part_tran_srl_num = part_tran_srl_num
WHERE is_levy AND part_tran_type = 'C'
