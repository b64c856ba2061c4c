-- The merchants' credits by booking day and settled day.
-- uses: merchant_credits
WITH found AS (
    SELECT DISTINCT *,
        regexp_extract(
            tran_particular, '\D(\d\d?)[-/]+(\d\d?)[-/]+(\d{3,4})(?:\D|$)', ['d', 'm', 'y']
        ) AS typed
    FROM merchant_credits
),
dated AS (
    SELECT *,
        try_cast(typed.y AS INT) + if(length(typed.y) = 3, 2000, 0) AS full_year,
        try(make_date(nullif(full_year, 0), typed.m::INT, typed.d::INT)) AS settlement_date
    FROM found
)
SELECT
    category, tran_date, settlement_date,
    CAST(tran_date - settlement_date AS INT) AS lag_days,
    count(*) AS credits,
    CAST(sum(tran_amt) AS DECIMAL(28, 2)) AS volume
FROM dated
GROUP BY ALL
