-- The open receipts of each account by their age on the example date.
-- uses: receipt_attempts
WITH uncollected AS (
    SELECT foracid, tran_date, DATE '2023-11-27' - tran_date AS age
    FROM receipt_attempts
    GROUP BY foracid, tran_date, tran_id, part_tran_srl_num
    HAVING count(*) FILTER (coll_flg = 'Y') = 0
)
SELECT
    foracid,
    count(*) AS open_receipts,
    count(*) FILTER (age < 8) AS days_0_7,
    count(*) FILTER (age BETWEEN 8 AND 30) AS days_8_30,
    count(*) FILTER (age > 30) AS days_over_30,
    min(tran_date) AS oldest_receipt,
    50 * count(*) AS levy_due
FROM uncollected
GROUP BY ALL
