-- The verification numbers, with empty text as null and whether each is usable.
SELECT
    nullif(customer_id, '') AS customer_id,
    nullif(bvn, '') AS bvn,
    regexp_full_match(bvn, '[0-9]{11}') AND bvn <> '00000000000' AS is_valid
FROM rpt_customer_bvn
