"""Skew-resistant running aggregates and other order-dependent calculations.

A window partitioned by account sends all legs of the busiest account to a single task. These
operators build on `with_running_aggregates`, which uses evenly sized range partitions instead.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
)

from levybook.operators.joins import build_lookup_table
from levybook.storage.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, each given as ``{output column: input column}``.

    ``order_by`` must be unique within each key. Rows are range-partitioned by ``keys`` and
    ``order_by`` and materialized with their partition ID, which keeps the assignment stable even if
    executors are lost. Each partition is aggregated independently, then combined with the
    carry-over for its first key from preceding partitions.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum(column) for name, column in sums.items()}
    aggregates |= {name: F.max(column) for name, column in maxima.items()}
    partitioned = df.repartitionByRange(*keys, *order_by)
    indexed = materialize(partitioned.withColumn("_slice", spark_partition_id()))

    prior_w = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = (
        indexed.groupBy("_slice", *keys)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .select(
            struct("_slice", *keys).alias("_piece"),
            count("*").over(prior_w).alias("_earlier"),
            struct(
                *(F.sum(name).over(prior_w).alias(name) for name in sums),
                *(F.max(name).over(prior_w).alias(name) for name in maxima),
            ).alias("_carried"),
        )
        .where("_earlier > 0")
    )

    running_w = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    running_w = running_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partials = indexed.withColumns(
        {name: agg.over(running_w) for name, agg in aggregates.items()}
    )
    # Only a partition's first key can start in an earlier one, so each has at most one carry row.
    joined = partials.join(
        broadcast(carry), struct("_slice", *keys) == F.col("_piece"), "left"
    )
    return joined.selectExpr(
        *df.columns,
        *(
            f"coalesce({col} + _carried.{col}, {col}, _carried.{col}) AS {col}"
            for col in sums
        ),
        *(f"greatest({col}, _carried.{col}) AS {col}" for col in maxima),
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each left row to its key's latest right row at or before it, within ``tolerance``.

    Timestamp ties go to the greatest right row, comparing the remaining columns in order.
    Unmatched left rows get nulls. Both sides are unioned into one timeline, which avoids a cross
    join within each key.
    """
    payload = [
        right_time_col,
        *(c for c in right.columns if c not in (*keys, right_time_col)),
    ]
    candidates = (
        right.dropna(subset=[*keys, right_time_col])
        .groupBy(*keys, F.col(right_time_col).alias("_time"))
        .agg(F.max(struct(*payload)).alias("_offer"))
    )
    probes = left.select(
        *keys, F.col(left_time_col).alias("_time"), struct("*").alias("_probe")
    )
    # Right rows have a null _probe and sort first, so left rows can match at the same timestamp.
    timeline = candidates.unionByName(probes, allowMissingColumns=True)
    forward_filled = with_running_aggregates(
        timeline, keys, ["_time", "_probe"], maxima={"_latest": "_offer"}
    )
    within_tolerance = F.col(f"_latest.{right_time_col}") >= F.col("_time") - lit(
        tolerance
    )
    matched = forward_filled.withColumn(
        "_match", when(within_tolerance, F.col("_latest"))
    )
    return matched.where("_probe IS NOT NULL").select("_probe.*", "_match.*")


def compute_rolling_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amount_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Compute the rolling count (``events``) and sum (``total``) per key and timestamp.

    Both bounds of the ``lookback`` window are inclusive. Each timestamp's totals are added to a
    running sum once and subtracted on expiry, so cost does not grow with the rows per window.
    """
    totals = df.groupBy(*keys, time_col).agg(
        count("*").alias("n"), F.sum(amount_col).alias("amount")
    )
    deltas = totals.withColumn("expiry", F.col(time_col) + lit(lookback)).selectExpr(
        *keys,
        f"stack(2, {time_col}, false, n, amount, expiry, true, -n, -amount)"
        f" AS ({time_col}, leaving, n, amount)",
    )
    rolling_totals = with_running_aggregates(
        deltas, keys, [time_col, "leaving"], sums={"events": "n", "total": "amount"}
    )
    return rolling_totals.where("NOT leaving").select(
        *keys, time_col, "events", "total"
    )


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key, given as ``{output column: percent}``.

    Rows with a null key or value are excluded.
    """
    counts = (
        df.dropna(subset=[*keys, column])
        .groupBy(*keys, column)
        .agg(count("*").alias("n"))
    )
    ranked = with_running_aggregates(counts, keys, [column], sums={"_rank": "n"})
    group_sizes = build_lookup_table(ranked, keys, F.sum("n").alias("_size"))
    return (
        ranked.join(group_sizes, list(keys))
        .groupBy(*keys)
        .agg(
            *(
                expr(
                    f"min({column}) FILTER (WHERE _rank * 100 >= _size * {percent}) AS {name}"
                )
                for name, percent in percentiles.items()
            )
        )
    )
