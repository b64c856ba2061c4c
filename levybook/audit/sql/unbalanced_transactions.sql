-- The transactions whose live debits and credits differ.
-- uses: live_legs
SELECT
    bank_id, tran_date, tran_id,
    count(*) FILTER (part_tran_type = 'D') AS debit_legs,
    count(*) FILTER (part_tran_type = 'C') AS credit_legs,
    CAST(sum(if(part_tran_type = 'D', tran_amt, 0)) AS DECIMAL(28, 2)) AS debit_total,
    CAST(sum(if(part_tran_type = 'C', tran_amt, 0)) AS DECIMAL(28, 2)) AS credit_total,
    CAST(credit_total - debit_total AS DECIMAL(28, 2)) AS difference
FROM live_legs
GROUP BY bank_id, tran_date, tran_id
HAVING debit_total <> credit_total
