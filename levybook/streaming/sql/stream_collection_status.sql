-- The collection status of each receipt.
-- uses: receipt_attempts
SELECT
    foracid, tran_date, tran_id, part_tran_srl_num,
    count(*) AS attempts,
    if(count(*) FILTER (coll_flg = 'Y') > 0, 'COLLECTED', 'PENDING') AS status,
    max(coll_date) AS last_attempt,
    min(coll_date) FILTER (coll_flg = 'Y') AS collected_at,
    first(chrg_tran_id ORDER BY coll_date, chrg_tran_id NULLS LAST)
        FILTER (coll_flg = 'Y' AND coll_date IS NOT NULL) AS chrg_tran_id
FROM (SELECT DISTINCT * FROM receipt_attempts)
GROUP BY foracid, tran_date, tran_id, part_tran_srl_num
