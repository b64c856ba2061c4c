-- The number of rows that break each rule.
-- uses: ledger, attempts, core_accounts, warehouse_accounts, bvn_rows, branches
WITH verdicts(rule, table_name, failed) AS (
    SELECT 'leg_side', 'htd', part_tran_type NOT IN ('C', 'D') FROM ledger
    UNION ALL
    SELECT 'leg_flags', 'htd',
        coalesce(pstd_flg, '?') NOT IN ('Y', 'N') OR coalesce(del_flg, '?') NOT IN ('Y', 'N')
    FROM ledger
    UNION ALL
    SELECT 'leg_amount', 'htd', tran_amt <= 0 FROM ledger
    UNION ALL
    SELECT 'leg_posting', 'htd', pstd_flg = 'Y' AND pstd_date IS NULL FROM ledger
    UNION ALL
    SELECT 'log_receipt', 'stamp_duty',
        foracid IS NULL OR tran_id IS NULL OR tran_date IS NULL OR part_tran_srl_num IS NULL
    FROM attempts
    UNION ALL
    SELECT 'log_collection', 'stamp_duty',
        coll_flg = 'Y' AND (coll_date IS NULL OR chrg_tran_id IS NULL)
    FROM attempts
    UNION ALL
    SELECT 'account_customer', 'gam', cif_id IS NULL FROM core_accounts
    UNION ALL
    SELECT 'account_unit', 'accounts_dly', coalesce(length(vision_ouc), 0) < 10
    FROM warehouse_accounts
    UNION ALL
    SELECT 'bvn_format', 'rpt_customer_bvn', bvn IS NULL OR NOT regexp_full_match(bvn, '[0-9]{11}')
    FROM bvn_rows
    UNION ALL
    SELECT 'crm_repeat', 'crm_accounts', count(*) OVER (PARTITION BY orgkey, bank_id) > 1
    FROM crm_accounts
    UNION ALL
    SELECT 'branch_key', 'pwt_wht_states', sol_id IS NULL OR count(*) OVER (PARTITION BY sol_id) > 1
    FROM branches
)
SELECT rule, table_name, count(*) AS rows_checked, count(*) FILTER (failed) AS rows_failed
FROM verdicts
GROUP BY ALL
