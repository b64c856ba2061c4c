-- The bursts of small credits that reach the threshold together.
-- uses: live_legs, core_accounts
WITH small AS (
    SELECT *, rcre_time - lag(rcre_time) OVER (PARTITION BY acid ORDER BY rcre_time) AS pause
    FROM live_legs JOIN core_accounts USING (acid)
    WHERE is_customer AND part_tran_type = 'C' AND tran_amt > 0 AND tran_amt < 10000
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 10 MINUTES) OVER (PARTITION BY acid ORDER BY rcre_time)
            AS burst
    FROM small
)
SELECT
    acid,
    min(rcre_time) AS first_time,
    max(rcre_time) AS last_time,
    count(*) AS credits,
    CAST(sum(tran_amt) AS DECIMAL(28, 2)) AS total
FROM numbered
GROUP BY acid, burst
HAVING credits >= 3 AND total >= 10000
