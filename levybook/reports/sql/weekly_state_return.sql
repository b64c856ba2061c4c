-- The state reports per week and state, per week, and in all.
-- uses: backfill_state_report
WITH days AS (
    SELECT CAST(date_trunc('week', datee) AS DATE) AS week_start, * EXCLUDE (datee)
    FROM backfill_state_report
),
levels AS (
    SELECT 'STATE' AS level, * FROM days
    UNION ALL SELECT 'WEEK', * REPLACE (NULL AS state) FROM days
    UNION ALL SELECT 'TOTAL', * REPLACE (NULL AS week_start, NULL AS state) FROM days
)
SELECT level, week_start, state, CAST(sum(COLUMNS(* EXCLUDE (level, week_start, state))) AS BIGINT)
FROM levels
GROUP BY level, week_start, state
