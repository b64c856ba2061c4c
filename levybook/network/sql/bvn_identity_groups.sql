-- The customers that shared verification numbers connect.
-- uses: bvn_rows
WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, bvn FROM bvn_rows WHERE is_valid AND customer_id <> 'D000'
),
reach AS (
    SELECT customer_id AS origin, customer_id FROM held
    UNION
    SELECT origin, theirs.customer_id
    FROM reach JOIN held AS mine USING (customer_id) JOIN held AS theirs USING (bvn)
)
SELECT
    origin AS customer_id,
    min(reach.customer_id) AS group_id,
    count(DISTINCT reach.customer_id) AS group_size,
    count(DISTINCT bvn) AS group_bvns
FROM reach JOIN held USING (customer_id)
GROUP BY origin
