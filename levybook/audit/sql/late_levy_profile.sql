-- Each business date's levy credits by how many days late they were entered.
-- uses: live_legs, core_accounts
WITH booked AS (
    SELECT *,
        CAST(greatest(CAST(rcre_time AS DATE) - tran_date, 0) AS INT) AS days_late,
        cume_dist() OVER (PARTITION BY tran_date ORDER BY days_late) AS share_entered
    FROM live_legs JOIN core_accounts USING (acid)
    WHERE is_levy AND part_tran_type = 'C'
)
SELECT
    tran_date,
    days_late,
    count(*) AS credits,
    CAST(sum(tran_amt) AS DECIMAL(28, 2)) AS amount,
    share_entered
FROM booked
GROUP BY ALL
