-- The levied money by the sender's and the receiver's state.
-- uses: backfill_detail, account_dimension
SELECT
    coalesce(sender.state, 'EXTERNAL') AS sender_state,
    receiver.state AS receiver_state,
    count(*) AS receipts,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY receiver.state) AS share
FROM backfill_detail
JOIN account_dimension AS receiver ON receiver.account_no = receiving_bank_account_number
LEFT JOIN account_dimension AS sender ON sender.account_no = sender_account_number
GROUP BY 1, 2
