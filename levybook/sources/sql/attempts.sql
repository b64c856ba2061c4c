-- Every row of the collection log, with empty text as null.
SELECT * REPLACE (
    nullif(foracid, '') AS foracid,
    nullif(tran_id, '') AS tran_id,
    nullif(chrg_tran_id, '') AS chrg_tran_id,
    nullif(coll_flg, '') AS coll_flg
)
FROM stamp_duty
