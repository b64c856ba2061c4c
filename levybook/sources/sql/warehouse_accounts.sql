-- The warehouse snapshot of the accounts, with empty text as null.
SELECT nullif(COLUMNS(*), '') FROM accounts_dly
