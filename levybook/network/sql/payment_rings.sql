-- The accounts that reach each other by large transfers.
-- uses: customer_transfers
WITH RECURSIVE steps AS (FROM customer_transfers WHERE amount >= 1000000),
reach AS (
    SELECT payer_acid AS acid, payee_acid AS other FROM steps
    UNION
    SELECT acid, payee_acid FROM reach JOIN steps ON payer_acid = other
),
members AS (
    SELECT acid, min(other) AS ring_id, count(*) AS ring_size
    FROM (SELECT acid, other FROM reach INTERSECT SELECT other, acid FROM reach)
    GROUP BY ALL
),
inside AS (
    SELECT payer.ring_id, count(*) AS ring_transfers, sum(amount)::DECIMAL(28, 2) AS ring_amount
    FROM steps
    JOIN members AS payer ON payer.acid = payer_acid
    JOIN members AS payee ON payee.acid = payee_acid AND payee.ring_id = payer.ring_id
    GROUP BY ALL
)
SELECT * FROM members JOIN inside USING (ring_id)
