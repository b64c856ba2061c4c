"""Audit checks that explain discrepancies between the ledger, collection log and filed reports."""
