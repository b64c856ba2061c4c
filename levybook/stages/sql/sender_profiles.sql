-- The greatest debited account of each levied transaction.
-- uses: original_legs, local_accounts, customer_bvn
SELECT sender.*, account.customer_id, account.account_name, strict_bvn AS bvn
FROM (
    SELECT run_date, bank_id, tran_date, tran_id, max(foracid) AS foracid
    FROM original_legs
    WHERE part_tran_type = 'D'
    GROUP BY ALL
) AS sender
JOIN local_accounts AS account ON account.account_no = sender.foracid
LEFT JOIN customer_bvn USING (customer_id)
