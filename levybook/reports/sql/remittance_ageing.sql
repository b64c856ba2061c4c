-- Each day's levy with the day on which payments out, oldest levy first, had cleared it.
-- uses: live_legs, core_accounts
WITH days AS (
    SELECT
        acid,
        tran_date,
        CAST(sum(if(part_tran_type = 'C', tran_amt, 0)) AS DECIMAL(28, 2)) AS collected,
        sum(collected) OVER so_far AS owed,
        sum(sum(if(part_tran_type = 'D', tran_amt, 0))) OVER so_far AS paid
    FROM live_legs JOIN core_accounts USING (acid)
    WHERE is_levy AND tran_amt > 0
    GROUP BY acid, tran_date
    WINDOW so_far AS (PARTITION BY acid ORDER BY tran_date)
)
SELECT
    acid,
    due.tran_date,
    due.collected,
    least(due.collected, greatest(due.owed - max(other.paid), 0))::DECIMAL(28, 2) AS still_held,
    min(greatest(other.tran_date, due.tran_date)) FILTER (other.paid >= due.owed) AS cleared_on,
    CAST(cleared_on - due.tran_date AS INT) AS days_held
FROM days AS due JOIN days AS other USING (acid)
WHERE due.collected > 0
GROUP BY acid, due.tran_date, due.collected, due.owed
