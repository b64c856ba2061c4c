-- The levy that each account paid wrongly, less its refunds.
-- uses: confirmed_attempts, exempt_receipts_levied, live_legs, core_accounts
WITH legs AS (FROM live_legs JOIN core_accounts USING (acid) WHERE bank_id = 'NG'),
refunds AS (
    SELECT foracid, sum(tran_amt) AS amount
    FROM legs
    SEMI JOIN (FROM legs WHERE is_levy AND part_tran_type = 'D') USING (tran_date, tran_id)
    WHERE is_customer AND part_tran_type = 'C'
    GROUP BY ALL
),
charged AS (
    SELECT
        foracid, tran_date, tran_id, part_tran_srl_num,
        count(DISTINCT (chrg_tran_id, CAST(coll_date AS DATE))) AS charges
    FROM confirmed_attempts
    WHERE coll_flg = 'Y'
    GROUP BY ALL
),
repeats AS (SELECT foracid, sum(charges - 1) AS n FROM charged WHERE charges > 1 GROUP BY ALL),
exempt AS (
    SELECT foracid, count(*) AS n
    FROM charged
    SEMI JOIN (
        SELECT *, receiving_bank_account_number AS foracid, date_of_transaction AS tran_date
        FROM exempt_receipts_levied
    ) USING (foracid, tran_date, tran_id, part_tran_srl_num)
    GROUP BY ALL
)
SELECT
    foracid,
    CAST(coalesce(repeats.n, 0) AS BIGINT) AS repeat_charges,
    coalesce(exempt.n, 0) AS exempt_receipts,
    CAST(coalesce(refunds.amount, 0) AS DECIMAL(28, 2)) AS refunded,
    CAST(50 * (repeat_charges + exempt_receipts) AS DECIMAL(28, 2)) AS refund_due,
    CAST(greatest(refund_due - refunded, 0) AS DECIMAL(28, 2)) AS outstanding,
    CAST(greatest(refunded - refund_due, 0) AS DECIMAL(28, 2)) AS excess_refund
FROM repeats FULL JOIN exempt USING (foracid) FULL JOIN refunds USING (foracid)
