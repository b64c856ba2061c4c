-- The liable receipts from the threshold on that are not logged.
-- uses: liable_receipts, attempts
SELECT *
FROM liable_receipts
ANTI JOIN (SELECT * REPLACE (CAST(tran_date AS DATE) AS tran_date) FROM attempts)
    USING (tran_date, tran_id, part_tran_srl_num)
WHERE amount >= 10000
