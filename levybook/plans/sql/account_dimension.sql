-- One reporting row per local account.
-- uses: local_accounts, branches, customer_records, customer_bvn
SELECT
    account_no, internal_acid, customer_id, account_name, account_type, currency, sol_id,
    (SELECT coalesce(max(state), 'NA') FROM branches WHERE sol_id = account.sol_id) AS state,
    (
        SELECT if(count(*) = 0, 'UNKNOWN', if(count(corp_id) > 0, 'CORPORATE', 'INDIVIDUAL'))
        FROM customer_records
        WHERE customer_id = account.customer_id
    ) AS segment,
    (SELECT strict_bvn FROM customer_bvn WHERE customer_id = account.customer_id) AS bvn
FROM local_accounts AS account
