-- The charges that no collection explains, with the reason.
-- uses: logged_pairs, attempts
SELECT DISTINCT
    cr_tran_date AS run_date,
    dr_tran_id, dr_part_tran_srl_num, dr_acid, dr_account, dr_pstd_date, dr_tran_amt,
    CASE
        WHEN EXISTS (
            FROM attempts AS near
            WHERE near.foracid = dr_account AND near.chrg_tran_id = dr_tran_id
              AND CAST(near.coll_date AS DATE) = CAST(dr_pstd_date AS DATE)
        ) THEN 'NOT_FLAGGED'
        WHEN EXISTS (
            FROM attempts AS near WHERE near.foracid = dr_account AND near.chrg_tran_id = dr_tran_id
        ) THEN 'OTHER_DAY'
        ELSE 'NO_LOG'
    END AS reason
FROM logged_pairs
WHERE coll_flg IS NULL
