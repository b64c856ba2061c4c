-- The distinct pairs of levy credits and debits.
-- uses: charge_pairs
SELECT DISTINCT
    cr_tran_date AS tran_date, cr_tran_id AS tran_id, cr_tran_amt AS tran_amt,
    cr_part_tran_srl_num, cr_acid, dr_part_tran_srl_num, dr_acid, dr_account, dr_pstd_date
FROM charge_pairs
