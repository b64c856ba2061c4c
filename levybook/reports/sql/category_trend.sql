-- The receipts of each calendar day by category, with weekly comparisons.
-- uses: classified_receipts
WITH calendar AS (
    SELECT unnest(generate_series(min(week_date), max(week_date), INTERVAL 1 DAY))::DATE
        AS week_date
    FROM classified_receipts
),
days AS (
    SELECT
        week_date,
        count(*) FILTER (category = 'CASH') AS cash,
        count(*) FILTER (category = 'WEB') AS web,
        count(*) FILTER (category = 'INTERBANK') AS interbank,
        count(*) FILTER (category = 'INTRABANK') AS intrabank,
        count(category) AS total
    FROM calendar LEFT JOIN classified_receipts USING (week_date)
    GROUP BY ALL
)
SELECT *,
    total - (SELECT total FROM days WHERE week_date = today.week_date - 7) AS change_7d,
    (SELECT avg(total) FROM days WHERE today.week_date - week_date BETWEEN 0 AND 6) AS mean_7d,
    (SELECT 50 * sum(total) FROM days WHERE week_date <= today.week_date)::BIGINT AS levy_to_date
FROM days AS today
