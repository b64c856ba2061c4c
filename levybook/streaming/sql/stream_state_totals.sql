-- The distinct collections per day, state and customer segment.
-- uses: attempts, account_dimension
SELECT
    CAST(coll_date AS DATE) AS coll_day,
    coalesce(account_dimension.state, 'NA') AS state,
    count(*) FILTER (segment = 'CORPORATE') AS corporate,
    count(*) FILTER (segment = 'INDIVIDUAL') AS individual,
    count(*) FILTER (segment = 'UNKNOWN' OR segment IS NULL) AS "unknown",
    count(*) AS collections,
    50 * count(*) AS levy
FROM (SELECT DISTINCT * FROM attempts WHERE coll_flg = 'Y' AND coll_date IS NOT NULL)
LEFT JOIN account_dimension ON account_no = foracid
GROUP BY ALL
