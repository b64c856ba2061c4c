-- The ten customers with the most levied receipts in each state.
-- uses: backfill_detail, account_dimension
WITH paid AS (
    SELECT state, customer_id, count(*) AS receipts, sum(amount) AS received
    FROM backfill_detail
    JOIN account_dimension ON account_no = receiving_bank_account_number
    WHERE customer_id <> 'D000'
    GROUP BY ALL
)
SELECT
    state,
    row_number() OVER (PARTITION BY state ORDER BY receipts DESC, received DESC, customer_id)::INT
        AS position,
    customer_id,
    receipts,
    CAST(received AS DECIMAL(28, 2)) AS amount_received,
    50 * receipts AS levy
FROM paid
QUALIFY position <= 10
