-- The account master, with empty text as null and the role of each account.
SELECT
    acid,
    foracid,
    nullif(acct_name, '') AS acct_name,
    nullif(schm_type, '') AS schm_type,
    nullif(cif_id, '') AS cif_id,
    foracid LIKE 'NGN%2508080' AS is_levy,
    cif_id NOT IN ('', 'D000') AS is_customer
FROM gam
