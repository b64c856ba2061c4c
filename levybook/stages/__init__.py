"""Transformations from ledger legs to levied receipts and their summaries.

charges -> links -> legs -> receipts -> summaries, enriched with customer, branch and merchant
data. Each stage processes any number of business dates in a single pass.
"""
