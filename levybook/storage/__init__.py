"""Sinks: partitioned Parquet tables, CSV reports, progress logs and scratch space."""
