"""Test generic operators against brute force on skewed data (one key has about half the rows)."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from levybook.operators import joins
from levybook.operators.ranking import top_n_per_group
from levybook.operators.running import (
    as_of_join,
    compute_exact_percentiles,
    with_running_aggregates,
    compute_rolling_totals,
)
from levybook.operators.sessions import sessionize
from tests.support.compare import collect_multiset, collect_sorted

EVENT_SCHEMA = "key string, time timestamp_ntz, id long, amount decimal(18,2)"


def random_events(count, seed=0):
    """Generate events around midnight, with coarse timestamps to force ties and boundary cases."""
    rng = random.Random(seed)
    return sorted(
        (
            rng.choice(["hot"] * 5 + list("abxyz")),
            datetime(2023, 11, 4, 20) + timedelta(minutes=5 * rng.randrange(90)),
            event_id,
            Decimal(rng.randrange(-500, 2000)) / 100,
        )
        for event_id in range(count)
    )


def group_events_by_key(events):
    return {key: list(group) for key, group in groupby(events, lambda event: event[0])}


@pytest.fixture(autouse=True)
def several_slices(configure):
    """Stop Spark coalescing small inputs into one task, which would hide partition boundary bugs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )


@pytest.fixture
def frame(spark):
    return lambda events: spark.createDataFrame(events[::-1], EVENT_SCHEMA)


def test_running_aggregates_carry_across_partitions(frame):
    events = random_events(300)
    result = with_running_aggregates(
        frame(events), ["key"], ["time", "id"], {"sum": "amount"}, {"max": "amount"}
    )
    expected = []
    for group in group_events_by_key(events).values():
        _, _, ids, amounts = zip(*group)
        expected += zip(ids, accumulate(amounts), accumulate(amounts, max))
    assert collect_sorted(result, "id", "sum", "max") == sorted(expected)


def test_running_aggregates_group_null_keys_and_skip_null_values(spark):
    df = spark.range(40).selectExpr(
        "CAST(NULL AS STRING) AS key", "id", "if(id = 3, 5, NULL) x"
    )
    expected = [(i, 5 if i >= 3 else None) for i in range(40)]
    assert (
        collect_sorted(
            with_running_aggregates(df, ["key"], ["id"], {"sum": "x"}), "id", "sum"
        )
        == expected
    )


def test_as_of_join_matches_latest_row_within_tolerance(frame):
    tolerance = timedelta(minutes=15)
    left_events = random_events(150, seed=1)
    right_events = random_events(120, seed=2)
    null_time_event = ("hot", None, 999, Decimal(0))
    right = frame([*right_events, null_time_event]).selectExpr(
        "key", "time AS offered", "id AS offer"
    )
    left = frame([*left_events, null_time_event] * 2)
    result = as_of_join(left, right, ["key"], "time", "offered", tolerance)
    expected = [(999, None)]
    for key, time, event_id, _ in left_events:
        matches = [
            row
            for row in right_events
            if row[0] == key and time - tolerance <= row[1] <= time
        ]
        expected.append((event_id, max(matches)[2] if matches else None))
    assert collect_multiset(result, "id", "offer") == Counter(expected * 2)


def test_rolling_totals_include_both_window_bounds(frame):
    events = random_events(250)
    window = timedelta(minutes=30)
    expected = set()
    for key, time, _, _ in events:
        amounts = [
            row[3]
            for row in events
            if row[0] == key and time - window <= row[1] <= time
        ]
        expected.add((key, time, len(amounts), sum(amounts)))
    assert collect_multiset(
        compute_rolling_totals(frame(events), ["key"], "time", "amount", window)
    ) == Counter(expected)


def test_exact_percentiles(frame):
    events = [
        (key, time, event_id % 17, amount)
        for key, time, event_id, amount in random_events(200)
    ]
    null_event = ("hot", None, None, None)
    result = compute_exact_percentiles(
        frame([*events, null_event]), ["key"], "id", {"p50": 50, "p95": 95}
    )

    def percentile(values, percent):
        return min(
            v
            for v in values
            if 100 * sum(w <= v for w in values) >= percent * len(values)
        )

    ids_by_key = {
        key: [event[2] for event in group]
        for key, group in group_events_by_key(events).items()
    }
    expected = [
        (key, percentile(ids, 50), percentile(ids, 95))
        for key, ids in ids_by_key.items()
    ]
    assert collect_sorted(result) == expected


@pytest.mark.parametrize("minutes", [5, 7, 10])
def test_sessionize_merges_events_within_gap_and_across_midnight(frame, minutes):
    events = random_events(200)
    gap = timedelta(minutes=minutes)
    expected = []
    for key, time, _, amount in events:
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            _, session_start, _, count, total = expected.pop()
            expected.append((key, session_start, time, count + 1, total + amount))
        else:
            expected.append((key, time, time, 1, amount))
    assert (
        collect_sorted(sessionize(frame(events), ["key"], "time", "amount", gap))
        == expected
    )


def test_top_n_per_group(frame):
    events = random_events(60)
    expected = [
        (key, position, event[2])
        for key, group in group_events_by_key(events).items()
        for position, event in enumerate(group[:4], 1)
    ]
    result = top_n_per_group(frame(events), ["key"], ["time", "id"], 4)
    assert collect_sorted(result, "key", "position", "id") == expected


def test_salted_join_matches_plain_join_and_distributes_hot_key(frame):
    left = random_events(200)
    right = random_events(40, seed=1)
    salted_left = joins.SaltedSide(
        frame(left).select("key", "id"), ["key"], ["id"], lane_rows=10
    )
    joined = salted_left.join(frame(right).selectExpr("key", "id AS other"))
    expected = Counter(
        (lhs[2], rhs[2]) for lhs in left for rhs in right if lhs[0] == rhs[0]
    )
    assert collect_multiset(joined, "id", "other") == expected
    rows_per_partition = collect_multiset(
        joined.where("key = 'hot'"), spark_partition_id()
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


@pytest.mark.parametrize("max_listed", [1, 10])
def test_filter_by_keys_gives_same_result_for_in_list_and_join(
    spark, frame, max_listed
):
    events = random_events(50)
    keys_df = spark.createDataFrame([("a",), ("hot",), ("hot",), (None,)], "key string")
    result = joins.filter_by_keys(
        frame([*events, (None,) * 4]), keys_df, "key", max_listed
    )
    assert collect_sorted(result) == [
        event for event in events if event[0] in ("a", "hot")
    ]


def test_null_keys_match_in_null_safe_anti_join_but_not_semi_join(spark):
    left = spark.createDataFrame([(1, None), (1, 2), (3, 4)], "a int, b int")
    right = spark.createDataFrame([(1, None), (1, 2), (1, 2)], "a int, b int")
    assert collect_sorted(joins.semi_join(left, right, ["a", "b"])) == [(1, 2)]
    assert collect_sorted(joins.null_safe_anti_join(left, right, ["a", "b"])) == [
        (3, 4)
    ]
