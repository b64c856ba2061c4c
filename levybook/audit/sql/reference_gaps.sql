-- The keys that one source uses and another lacks.
-- uses: attempts, local_accounts, customer_records, branches
WITH gaps(relation, missing_key) AS (
    SELECT 'leg_core', acid FROM htd ANTI JOIN gam USING (acid)
    UNION ALL
    SELECT 'leg_warehouse', acid FROM htd ANTI JOIN local_accounts ON acid = internal_acid
    WHERE bank_id = 'NG'
    UNION ALL
    SELECT 'log_account', foracid FROM attempts ANTI JOIN local_accounts ON foracid = account_no
    UNION ALL
    SELECT 'account_crm', customer_id
    FROM local_accounts ANTI JOIN customer_records USING (customer_id)
    UNION ALL
    SELECT 'account_branch', sol_id FROM local_accounts ANTI JOIN branches USING (sol_id)
)
SELECT relation, missing_key, count(*) AS row_count
FROM gaps
WHERE missing_key IS NOT NULL
GROUP BY ALL
