"""The scheduled run for one business date."""

import logging
from collections.abc import Callable
from datetime import date

from levybook.functions.dates import parse_run_date
from levybook.plans.loads import BatchLoader
from levybook.plans.warehouse import Warehouse
from levybook.sources.bank import Bank

logger = logging.getLogger(__name__)

# Each step reads the persisted output of earlier steps, so the summaries reconcile with the detail
# even if the ledger changes before an interrupted run is resumed.
STEPS: dict[str, Callable[[BatchLoader], object]] = {
    "pairs": BatchLoader.stage_pairs,
    "links": BatchLoader.stage_links,
    "detail": lambda loader: loader.load_detail(
        loader.stage_receipts(loader.receipts_from_links())
    ),
    "state_report": lambda loader: loader.export_state_report(*loader.run_dates),
    "summary_by_date": lambda loader: loader.load_summary_by_date(
        loader.staged_receipts()
    ),
    "summary_total": lambda loader: loader.load_summary_total(loader.staged_receipts()),
}


def run_day(
    bank: Bank,
    warehouse: Warehouse,
    run_date: date | str | None = None,
    stop_after: str | None = None,
) -> list[str]:
    """Run the pipeline for one business date (default: yesterday) and return the executed steps.

    Each step overwrites only this date's partition of one output, and the run aborts on the first
    failure. A run that failed or ended at ``stop_after`` resumes from that point when restarted.
    A completed date is reprocessed from the beginning.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {', '.join(STEPS)}")
    day = parse_run_date(run_date)
    bank.check_schemas()
    loader = BatchLoader(bank, warehouse, [day])
    progress = warehouse.progress(str(day))
    executed_steps = []
    for step in progress.begin(list(STEPS)):
        STEPS[step](loader)
        progress.mark(step)
        logger.info("%s: %s is stored", day, step)
        executed_steps.append(step)
        if step == stop_after:
            break
    return executed_steps
