-- The PageRank of each account after twenty iterations.
-- uses: customer_transfers
WITH RECURSIVE edges AS (
    SELECT payer_acid, payee_acid, count(*) / sum(count(*)) OVER (PARTITION BY payer_acid) AS share
    FROM customer_transfers
    GROUP BY payer_acid, payee_acid
),
nodes AS (
    SELECT
        acid,
        (SELECT count(*) FROM edges WHERE payee_acid = acid) AS payers,
        (SELECT count(*) FROM edges WHERE payer_acid = acid) AS payees,
        count(*) OVER () AS n
    FROM (SELECT payer_acid AS acid FROM edges UNION SELECT payee_acid FROM edges)
),
ranks AS (
    SELECT *, 0 AS iteration, 1 / n AS score FROM nodes
    UNION ALL
    SELECT
        acid, payers, payees, n,
        iteration + 1,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(payees = 0, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT payee_acid, sum(score * share) AS received
        FROM ranks JOIN edges ON payer_acid = acid
        GROUP BY ALL
    ) ON payee_acid = acid
    WHERE iteration < 20
)
SELECT acid, payers, payees, score FROM ranks WHERE iteration = 20
