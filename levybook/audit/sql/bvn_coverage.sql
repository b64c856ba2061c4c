-- The detail rows of each state by the quality of their verification numbers.
-- uses: backfill_detail, account_dimension, bvn_rows
WITH graded AS (
    SELECT
        state,
        CASE
            WHEN receiving_bvn IS NULL THEN 'missing'
            WHEN receiving_bvn IN (SELECT bvn FROM bvn_rows WHERE is_valid) THEN 'valid'
            WHEN lower(receiving_bvn) = 'null' THEN 'null text'
            ELSE 'malformed'
        END AS grade,
        customer_id IN (SELECT customer_id FROM bvn_rows WHERE is_valid) AS has_valid,
        sender_account_number IS NOT NULL
            AND NOT EXISTS (FROM bvn_rows WHERE is_valid AND bvn = sender_bvn) AS unverified
    FROM backfill_detail
    JOIN account_dimension ON account_no = receiving_bank_account_number
)
SELECT
    state,
    count(*) AS receipts,
    count(*) FILTER (grade = 'valid') AS receiver_valid,
    count(*) FILTER (grade = 'missing') AS receiver_missing,
    count(*) FILTER (grade = 'null text') AS receiver_null_text,
    count(*) FILTER (grade = 'malformed') AS receiver_malformed,
    count(*) FILTER (grade <> 'valid' AND has_valid) AS repairable,
    count(*) FILTER (unverified) AS sender_unverified
FROM graded
GROUP BY ALL
