-- The largest 24-hour run of small transfers between each payer and payee.
-- uses: customer_transfers
WITH periods AS (
    SELECT
        payer_acid,
        payee_acid,
        count(*) OVER last_day AS transfers,
        CAST(sum(amount) OVER last_day AS DECIMAL(28, 2)) AS total,
        min(rcre_time) OVER last_day AS first_time,
        rcre_time AS last_time
    FROM customer_transfers
    WHERE amount > 0 AND amount < 10000 AND payer_customer <> payee_customer
    WINDOW last_day AS (
        PARTITION BY payer_acid, payee_acid ORDER BY rcre_time
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW
    )
)
SELECT *
FROM periods
WHERE transfers >= 3 AND total >= 10000
QUALIFY 1 = row_number() OVER (PARTITION BY payer_acid, payee_acid ORDER BY total DESC, last_time)
