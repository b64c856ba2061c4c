-- The complete links that are missing from the detail, with the reason.
-- uses: origin_links, backfill_detail, ledger, local_accounts
WITH dropped AS (
    SELECT run_date, foracid, tran_date, tran_id, part_tran_srl_num
    FROM origin_links
    WHERE COLUMNS(*) IS NOT NULL
    EXCEPT
    SELECT week_date, receiving_bank_account_number, date_of_transaction, tran_id, part_tran_srl_num
    FROM backfill_detail
)
SELECT DISTINCT
    dropped.*,
    CASE
        WHEN acid IS NULL THEN 'NO_LEG'
        WHEN coalesce(pstd_flg, 'N') <> 'Y' OR coalesce(del_flg, 'Y') = 'Y' THEN 'NOT_LIVE'
        WHEN part_tran_type <> 'C' THEN 'NOT_CREDIT'
        WHEN account_no IS NULL THEN 'NO_ACCOUNT'
        WHEN coalesce(account_type, '?') NOT IN ('CAA', 'ODA', 'SBA') THEN 'ACCOUNT_TYPE'
        ELSE 'NO_SENDER'
    END AS reason
FROM dropped
LEFT JOIN (FROM ledger WHERE bank_id = 'NG') USING (tran_date, tran_id, part_tran_srl_num)
LEFT JOIN local_accounts ON account_no = foracid AND internal_acid = acid
