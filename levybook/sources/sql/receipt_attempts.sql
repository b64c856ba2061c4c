-- The log rows that name a receipt in full, with the receipt's day as tran_date.
-- uses: attempts
SELECT * EXCLUDE (tran_date), tran_date AS tran_time, CAST(tran_date AS DATE) AS tran_date
FROM attempts
WHERE foracid IS NOT NULL AND tran_id IS NOT NULL
  AND tran_date IS NOT NULL AND part_tran_srl_num IS NOT NULL
