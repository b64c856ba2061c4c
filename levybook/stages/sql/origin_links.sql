-- The receipts behind each run date's charges on each account.
-- uses: logged_pairs
SELECT DISTINCT
    cr_tran_date AS run_date,
    foracid,
    tran_id,
    CAST(tran_date AS DATE) AS tran_date,
    part_tran_srl_num,
    dr_acid AS acid
FROM logged_pairs
