-- How many of each day's receipts were collected, and how soon.
-- uses: receipt_attempts
WITH outcomes AS (
    SELECT
        tran_date,
        min(coll_date) FILTER (coll_flg = 'Y') AS collected_at,
        floor(date_diff('microsecond', min(tran_time), collected_at) / 1e6)::BIGINT AS delay
    FROM receipt_attempts
    GROUP BY foracid, tran_date, tran_id, part_tran_srl_num
)
SELECT
    tran_date,
    count(*) AS receipts,
    count(delay) AS collected,
    count(*) FILTER (CAST(collected_at AS DATE) <= tran_date) AS same_day,
    count(*) FILTER (CAST(collected_at AS DATE) <= tran_date + 7) AS within_7_days,
    list(delay ORDER BY delay NULLS LAST)[(50 * collected + 99) // 100] AS median_delay,
    list(delay ORDER BY delay NULLS LAST)[(95 * collected + 99) // 100] AS p95_delay
FROM outcomes
GROUP BY tran_date
