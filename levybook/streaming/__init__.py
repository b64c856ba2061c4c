"""Structured Streaming jobs that update tables incrementally as ledger and log rows arrive.

Legs can arrive days after their business date, and duplicates days after that. None may be
dropped, so no job uses a watermark. Each micro-batch processes only the keys it affects:

- Totals and status jobs use Spark's state store, preferably backed by RocksDB.
- Jobs that join or order rows persist them in an `AppendOnlyTable`, look up the batch's
  transactions or accounts there, and recompute only those results. This lets Spark split hot keys.

Results are appended, as new rows or as new versions in a `ChangeLog`, and fragmented date
partitions are compacted as needed. Results are unaffected by replays, arrival order or batching.
"""
