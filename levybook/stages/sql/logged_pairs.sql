-- Each pair with each collection that names its debit, or with nulls if none does.
-- uses: charge_pairs, attempts
SELECT pair.*, attempt.*
FROM charge_pairs AS pair
LEFT JOIN (SELECT * FROM attempts WHERE coll_flg = 'Y') AS attempt
    ON attempt.foracid = pair.dr_account
    AND attempt.chrg_tran_id = pair.dr_tran_id
    AND CAST(attempt.coll_date AS DATE) = CAST(pair.dr_pstd_date AS DATE)
