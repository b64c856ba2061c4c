-- Each merchant credit with the date at a fixed position of its narrative.
-- uses: merchant_credits
WITH split AS (
    SELECT *, split(replace(replace(tran_particular, '/', ''), '-019', '-2019'), '-') AS fields
    FROM merchant_credits
),
spelled AS (
    SELECT *,
        fields[3][:4] || '-' || fields[2][:2] || '-'
            || lpad(fields[1][if(category = 'POS_MERCHANT', 16, 17):], 2, '0') AS iso
    FROM split
)
SELECT
    bank_id, tran_date, tran_id, part_tran_srl_num, category, tran_amt, tran_particular,
    if(regexp_full_match(iso, '\d{4}-\d{2}-\d{2}') AND iso >= '0001', try_cast(iso AS DATE), NULL)
        AS settlement_date
FROM spelled
