-- The levied transactions with several debited accounts.
-- uses: original_legs
WITH payers AS (
    SELECT *,
        sum(tran_amt) OVER (PARTITION BY run_date, tran_date, tran_id, foracid)::DECIMAL(28, 2)
            AS paid
    FROM original_legs
    WHERE part_tran_type = 'D'
)
SELECT
    run_date, tran_date, tran_id,
    count(DISTINCT acid) AS debited_accounts,
    max(foracid) AS reported_sender,
    last(paid ORDER BY foracid) AS reported_amount,
    last(foracid ORDER BY paid, foracid) AS largest_payer,
    max(paid) AS largest_amount,
    reported_sender = largest_payer AS agrees
FROM payers
GROUP BY run_date, tran_date, tran_id
HAVING debited_accounts >= 2
