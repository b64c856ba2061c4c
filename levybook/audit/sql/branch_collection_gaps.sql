-- Each branch's logged receipts on each day against the expected number.
-- uses: receipt_attempts, local_accounts
WITH logged AS (
    SELECT DISTINCT sol_id, foracid, tran_date, tran_id, part_tran_srl_num
    FROM receipt_attempts JOIN local_accounts ON account_no = foracid
    WHERE length(vision_ouc) >= 10
),
cells AS (
    SELECT
        sol_id,
        tran_date,
        (SELECT count(*) FROM logged WHERE sol_id = b.sol_id AND tran_date = d.tran_date)
            AS receipts,
        CAST(b.n AS HUGEINT) * d.n AS product,
        (SELECT count(*) FROM logged) AS overall
    FROM (SELECT sol_id, count(*) AS n FROM logged GROUP BY ALL) AS b,
         (SELECT tran_date, count(*) AS n FROM logged GROUP BY ALL) AS d
)
SELECT
    sol_id, tran_date, receipts,
    product / overall AS expected,
    product >= 10 * overall AND 4 * receipts * overall < product AS gap
FROM cells
