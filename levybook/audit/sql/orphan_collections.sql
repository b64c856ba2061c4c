-- The collections without a charge, with the reason.
-- uses: attempts, charge_pairs, ledger, core_accounts
SELECT DISTINCT
    * EXCLUDE (coll_flg),
    CASE
        WHEN foracid IS NULL OR chrg_tran_id IS NULL OR coll_date IS NULL THEN 'INCOMPLETE'
        WHEN EXISTS (
            FROM ledger JOIN core_accounts USING (acid)
            WHERE part_tran_type = 'D'
              AND ledger.tran_id = attempts.chrg_tran_id
              AND core_accounts.foracid = attempts.foracid
              AND CAST(pstd_date AS DATE) = CAST(attempts.coll_date AS DATE)
        ) THEN 'UNPAIRED'
        ELSE 'NO_CHARGE'
    END AS reason
FROM attempts
WHERE coll_flg = 'Y' AND NOT EXISTS (
    FROM charge_pairs
    WHERE dr_account = foracid AND dr_tran_id = chrg_tran_id
      AND CAST(dr_pstd_date AS DATE) = CAST(coll_date AS DATE)
)
