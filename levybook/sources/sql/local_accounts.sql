-- The accounts of the reporting country and book, with their branch.
-- uses: warehouse_accounts
SELECT *, nullif(substring(vision_ouc, 7, 4), '') AS sol_id
FROM warehouse_accounts
WHERE country = 'NG' AND le_book = '01'
