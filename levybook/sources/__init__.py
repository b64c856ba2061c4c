"""Schemas, readers, validation and database extraction for the bank's seven source tables."""
