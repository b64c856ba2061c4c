"""Backfill any number of business dates in a single pass."""

from collections.abc import Sequence
from datetime import date

from levybook.plans.loads import BatchLoader
from levybook.plans.warehouse import Warehouse
from levybook.sources.bank import Bank


def run_backfill(
    bank: Bank, warehouse: Warehouse, run_dates: Sequence[date] | None = None
) -> None:
    """Load detail, state reports and summaries for ``run_dates`` (default: all ledger dates).

    The output for each date matches that of its daily run. If interrupted, rerun the backfill.
    """
    bank.check_schemas()
    loader = BatchLoader(bank, warehouse, run_dates)
    loader.supersede_daily_runs()
    receipts = loader.stage_receipts(loader.receipts_from_sources())
    loader.load_detail(receipts, staged=True)
    loader.load_all_summaries(receipts)
