-- Every posted credit to a levy account with every posted debit of the same charge.
-- uses: ledger, core_accounts
WITH posted AS (
    SELECT * RENAME (foracid AS account, acct_name AS account_name)
    FROM ledger JOIN core_accounts USING (acid)
    WHERE pstd_flg = 'Y'
),
credits AS (SELECT COLUMNS('(.*)') AS 'cr_\1' FROM posted WHERE part_tran_type = 'C' AND is_levy),
debits AS (SELECT COLUMNS('(.*)') AS 'dr_\1' FROM posted WHERE part_tran_type = 'D')
SELECT
    cr_tran_id, cr_part_tran_srl_num, cr_tran_date, cr_value_date, cr_pstd_date, cr_rcre_time,
    cr_tran_amt, cr_acid, cr_account, cr_account_name, cr_tran_particular,
    dr_tran_id, dr_part_tran_srl_num, dr_tran_date, dr_value_date, dr_pstd_date, dr_rcre_time,
    dr_tran_amt, dr_acid, dr_schm_type AS account_type, dr_cif_id AS dr_customer_id,
    dr_account, dr_account_name, dr_tran_particular
FROM credits
JOIN debits ON cr_tran_date = dr_tran_date AND cr_tran_id = dr_tran_id AND cr_tran_amt = dr_tran_amt
WHERE cr_part_tran_srl_num <> dr_part_tran_srl_num
