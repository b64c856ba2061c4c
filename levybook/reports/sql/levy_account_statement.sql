-- The running balance of each levy account.
-- uses: live_legs, core_accounts
SELECT
    acid,
    row_number() OVER in_order AS line_no,
    bank_id, tran_date, tran_id, part_tran_srl_num, rcre_time,
    if(part_tran_type = 'C', tran_amt, -tran_amt) AS signed_amount,
    CAST(sum(signed_amount) OVER in_order AS DECIMAL(28, 2)) AS balance
FROM live_legs JOIN core_accounts USING (acid)
WHERE is_levy AND part_tran_type IN ('C', 'D')
WINDOW in_order AS (
    PARTITION BY acid ORDER BY tran_date, rcre_time, bank_id, tran_id, part_tran_srl_num
)
