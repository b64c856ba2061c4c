-- The credits to customers in transactions that debit one other customer account.
-- uses: live_legs, core_accounts
WITH single_payers AS (
    SELECT bank_id, tran_date, tran_id, any_value(acid) AS payer_acid
    FROM live_legs
    WHERE part_tran_type = 'D'
    GROUP BY ALL
    HAVING count(DISTINCT acid) = 1
)
SELECT
    bank_id, tran_date, tran_id, part_tran_srl_num, rcre_time,
    payer_acid,
    payee.acid AS payee_acid,
    payer.cif_id AS payer_customer,
    payee.cif_id AS payee_customer,
    tran_amt AS amount
FROM live_legs AS leg
JOIN single_payers USING (bank_id, tran_date, tran_id)
JOIN core_accounts AS payer ON payer.acid = payer_acid AND payer.is_customer
JOIN core_accounts AS payee ON payee.acid = leg.acid AND payee.is_customer
WHERE part_tran_type = 'C' AND payee.acid <> payer.acid
