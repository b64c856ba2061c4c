"""Registry of queries and streaming jobs that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from levybook.audit import queries as audit
from levybook.models import queries as models
from levybook.network import queries as network
from levybook.plans import queries as plans
from levybook.reports import queries as reports
from levybook.sketches import queries as sketches
from levybook.sources import queries as sources
from levybook.stages import queries as stages
from levybook.streaming import queries as streaming
from levybook.streaming.bursts import ReceiptBursts
from levybook.streaming.charges import ChargePairs, DetailLoad, OriginLinks
from levybook.streaming.totals import CollectionStatus, HourlyLevy, StateTotals


def _collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Each query takes a SparkSession and a directory of extracts. Reports are the queries that do not
# load data into a table.
REPORTS = _collect_public_functions(stages, audit, reports, network, sketches, models)
QUERIES = _collect_public_functions(sources, plans, streaming) | REPORTS

STREAMS = {
    "levy_hourly": HourlyLevy,
    "charge_pairs": ChargePairs,
    "origin_links": OriginLinks,
    "detail_load": DetailLoad,
    "state_totals": StateTotals,
    "collection_status": CollectionStatus,
    "receipt_bursts": ReceiptBursts,
}
