-- The credits of any size on levied accounts that are not own transfers.
-- uses: live_legs, local_accounts
WITH legs AS (FROM live_legs JOIN local_accounts ON internal_acid = acid WHERE bank_id = 'NG'),
received AS (
    SELECT tran_date, tran_id, part_tran_srl_num, account_no, customer_id, tran_amt AS amount
    FROM legs
    WHERE part_tran_type = 'C'
      AND account_type IN ('CAA', 'ODA', 'SBA') AND account_no <> '1022334931'
    QUALIFY account_no = min(account_no) OVER (PARTITION BY tran_date, tran_id, part_tran_srl_num)
)
SELECT *
FROM received
ANTI JOIN (FROM legs WHERE part_tran_type = 'D') USING (tran_date, tran_id, customer_id)
