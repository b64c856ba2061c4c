-- The detail rows of each identity group, or of a customer that is in none.
-- uses: backfill_detail, local_accounts, bvn_identity_groups
WITH parties AS (
    SELECT account_no, customer_id, coalesce(group_id, customer_id) AS party_id
    FROM local_accounts LEFT JOIN bvn_identity_groups USING (customer_id)
    WHERE customer_id <> 'D000'
)
SELECT
    receiver.party_id,
    count(DISTINCT receiver.customer_id) AS levied_customers,
    count(*) AS receipts,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS amount_received,
    50 * count(*) AS levy,
    count(*) FILTER (
        sender.party_id = receiver.party_id AND sender.customer_id <> receiver.customer_id
    ) AS from_same_party
FROM backfill_detail
JOIN parties AS receiver ON receiver.account_no = receiving_bank_account_number
LEFT JOIN parties AS sender ON sender.account_no = sender_account_number
GROUP BY ALL
