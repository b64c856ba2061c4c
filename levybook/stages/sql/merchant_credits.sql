-- The ledger rows by which merchants settle the levy in bulk.
-- uses: ledger, core_accounts
SELECT ledger.*, category
FROM ledger
JOIN core_accounts USING (acid)
JOIN (VALUES ('POS_MERCHANT', 'STAMP DUTY POS:'), ('WEB_MERCHANT', 'STAMP DUTY WEB'))
    AS channels(category, prefix) ON starts_with(tran_particular, prefix)
WHERE foracid = '1022334931'
  AND tran_date >= DATE '2019-09-18'
  AND part_tran_type = 'C' AND pstd_flg = 'Y' AND tran_sub_type = 'BI'
