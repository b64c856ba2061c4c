-- The last leviable receipt in the week before each unmatched charge.
-- uses: unmatched_charges, live_legs
SELECT
    run_date, dr_tran_id, dr_part_tran_srl_num, dr_acid, dr_pstd_date,
    tran_date AS origin_tran_date,
    tran_id AS origin_tran_id,
    part_tran_srl_num AS origin_part_tran_srl_num,
    tran_amt AS origin_tran_amt,
    pstd_date AS origin_pstd_date
FROM (SELECT *, row_number() OVER () AS charge FROM unmatched_charges)
LEFT JOIN (FROM live_legs WHERE bank_id = 'NG' AND part_tran_type = 'C' AND tran_amt >= 10000)
    ON acid = dr_acid AND pstd_date BETWEEN dr_pstd_date - INTERVAL 168 HOURS AND dr_pstd_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY charge
    ORDER BY pstd_date DESC, tran_date DESC, tran_id DESC, part_tran_srl_num DESC
)
