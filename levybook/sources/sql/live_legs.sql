-- Each posted and undeleted leg once.
-- uses: ledger
SELECT DISTINCT * FROM ledger WHERE pstd_flg = 'Y' AND del_flg <> 'Y'
