-- Every ledger row, with empty text as null.
SELECT * REPLACE (
    nullif(tran_particular, '') AS tran_particular,
    nullif(pstd_flg, '') AS pstd_flg,
    nullif(del_flg, '') AS del_flg,
    nullif(pstd_user_id, '') AS pstd_user_id,
    nullif(tran_type, '') AS tran_type,
    nullif(tran_sub_type, '') AS tran_sub_type
)
FROM htd
