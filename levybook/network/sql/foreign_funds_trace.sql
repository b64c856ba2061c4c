-- The fewest hops and the earliest arrival over all paths from a correspondent account.
-- uses: live_legs, core_accounts, interbank_patterns, customer_transfers
WITH RECURSIVE from_abroad AS (
    FROM live_legs
    JOIN core_accounts USING (acid)
    JOIN interbank_patterns ON foracid LIKE pattern
    WHERE part_tran_type = 'D' AND currency <> 'NGN'
),
paths AS (
    SELECT acid, 0 AS hops, rcre_time AS arrival
    FROM live_legs
    JOIN core_accounts USING (acid)
    SEMI JOIN from_abroad USING (bank_id, tran_date, tran_id)
    WHERE part_tran_type = 'C' AND is_customer
    UNION
    SELECT payee_acid, hops + 1, rcre_time
    FROM paths JOIN customer_transfers ON payer_acid = acid AND rcre_time > arrival
)
SELECT acid, min(hops) AS hops, min(arrival) AS first_reached FROM paths GROUP BY ALL
