-- The levy credits of each account per hour of entry.
-- uses: live_legs, core_accounts
SELECT
    acid,
    date_trunc('hour', rcre_time) AS hour_start,
    count(*) AS credits,
    CAST(sum(tran_amt) AS DECIMAL(28, 2)) AS amount,
    count(*) FILTER (tran_date < CAST(rcre_time AS DATE)) AS back_dated
FROM live_legs JOIN core_accounts USING (acid)
WHERE is_levy AND part_tran_type = 'C'
GROUP BY ALL
