-- The attempts, whatever their flag, that name a charge whose debit and levy credit are both live.
-- uses: receipt_attempts, live_legs, core_accounts
WITH legs AS (FROM live_legs JOIN core_accounts USING (acid)),
charges AS (
    SELECT debit.foracid AS account, tran_id AS charge_id, CAST(debit.pstd_date AS DATE) AS posted
    FROM legs AS debit JOIN legs AS credit USING (tran_date, tran_id, tran_amt)
    WHERE debit.part_tran_type = 'D' AND credit.part_tran_type = 'C' AND credit.is_levy
      AND debit.part_tran_srl_num <> credit.part_tran_srl_num
)
FROM receipt_attempts
SEMI JOIN charges
    ON account = foracid AND charge_id = chrg_tran_id AND posted = CAST(coll_date AS DATE)
