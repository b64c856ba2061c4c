"""Management reports and statements built from the levied receipts, the ledger and the log."""
