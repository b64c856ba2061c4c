-- The customer records of the reporting country.
SELECT orgkey AS customer_id, nullif(corp_id, '') AS corp_id FROM crm_accounts WHERE bank_id = 'NG'
