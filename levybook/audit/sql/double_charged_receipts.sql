-- The receipts with two or more charges.
-- uses: receipt_attempts
SELECT
    foracid, tran_date, tran_id, part_tran_srl_num,
    count(DISTINCT (chrg_tran_id, CAST(coll_date AS DATE))) AS charges,
    min(coll_date) AS first_collected,
    max(coll_date) AS last_collected,
    50 * (charges - 1) AS refund_due
FROM receipt_attempts
WHERE coll_flg = 'Y' AND chrg_tran_id IS NOT NULL AND coll_date IS NOT NULL
GROUP BY foracid, tran_date, tran_id, part_tran_srl_num
HAVING charges >= 2
