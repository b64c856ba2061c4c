"""Tests that each query with a SQL definition returns the same rows as that definition."""

from pathlib import Path

import pytest

import levybook
from levybook.catalog import QUERIES
from tests.support.compare import assert_matches_definition
from tests.support.messy import CUSTOMERS, generate_dirty_data

SQL_DEFINITION_NAMES = {
    path.stem for path in Path(levybook.__file__).parent.glob("*/sql/*.sql")
}
QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_DEFINITION_NAMES]

# Stages and outputs of the daily run, which the other queries depend on.
FILING_QUERIES = [
    "charge_pairs",
    "origin_links",
    "classified_receipts",
    "settlement_dates",
    "daily_run",
    "backfill_state_report",
    "backfill_summary_total",
]

LEDGER_JOIN_QUERIES = [
    "daily_run",
    "customer_transfers",
    "missed_levies",
    "orphan_collections",
    "stream_charge_pairs",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_data(result_of, messy_dir, name):
    row_count = assert_matches_definition(result_of(name, messy_dir), name, messy_dir)
    assert row_count > 0, "the input does not exercise the query"


@pytest.mark.parametrize("name", FILING_QUERIES)
def test_matches_sql_on_sample_data(result_of, small_dir, name):
    assert assert_matches_definition(result_of(name, small_dir), name, small_dir) > 0


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    """Write the dirty dataset, skewed by 300 copies of one levied receipt."""
    builder = generate_dirty_data()
    for _ in range(300):
        builder.levied("FLOOD", CUSTOMERS[3], CUSTOMERS[4])
    return builder.write(tmp_path_factory.mktemp("flooded"))


@pytest.mark.parametrize("name", LEDGER_JOIN_QUERIES)
def test_matches_sql_on_skewed_data_without_auto_broadcast(
    result_of, configure, flooded_dir, name
):
    """Run on heavily duplicated data with auto-broadcast disabled to exercise large-ledger plans."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_definition(result_of(name, flooded_dir), name, flooded_dir)
