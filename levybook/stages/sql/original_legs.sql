-- The live local legs of the transactions that links name.
-- uses: origin_links, live_legs, local_accounts
SELECT DISTINCT link.run_date, leg.*, account.account_no AS foracid, account.customer_id AS cif_id
FROM origin_links AS link
JOIN live_legs AS leg ON leg.tran_date = link.tran_date AND leg.tran_id = link.tran_id
JOIN local_accounts AS account ON account.internal_acid = leg.acid
WHERE leg.bank_id = 'NG'
