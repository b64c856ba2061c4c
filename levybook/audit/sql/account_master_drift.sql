-- The accounts on which core system and warehouse disagree.
-- uses: core_accounts, warehouse_accounts
WITH compared AS (
    SELECT
        if(account_no IS NULL, 'ONLY_CORE', if(acid IS NULL, 'ONLY_WAREHOUSE', 'DIFFERS'))
            AS status,
        acid, foracid, country, account_no, internal_acid,
        concat_ws(
            ',',
            if(foracid IS DISTINCT FROM account_no, 'number', NULL),
            if(acct_name IS DISTINCT FROM account_name, 'name', NULL),
            if(schm_type IS DISTINCT FROM account_type, 'type', NULL),
            if(cif_id IS DISTINCT FROM customer_id, 'customer', NULL)
        ) AS labels
    FROM core_accounts
    FULL JOIN (FROM warehouse_accounts WHERE le_book = '01') ON acid = internal_acid
)
SELECT * EXCLUDE (labels), if(status = 'DIFFERS', labels, NULL) AS differences
FROM compared
WHERE labels <> ''
