"""Tests that every query handles empty source tables."""

import pytest

from levybook.catalog import QUERIES

# Expected row counts for queries that return rows even when the sources are empty.
FIXED_ROW_COUNTS = {
    "source_validation": 11,
    "daily_run": 6,
    "daily_run_restart": 12,
    "daily_summary_total": 2,
    "threshold_scenarios": 6,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_sources(result_of, empty_dir, name):
    assert result_of(name, empty_dir).count() == FIXED_ROW_COUNTS.get(name, 0)
