"""Approximate distinct counts, quantiles and frequent items with known error bounds."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import BinaryType

from levybook.functions.dates import day_of, week_start
from levybook.functions.money import AMOUNT
from levybook.sources.bank import Bank
from levybook.sources.schemas import DATE, LONG, columns

# 2^14 HyperLogLog registers: 8 kB per day and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# KLL sketch size: a rank error under 0.15% with 99% confidence.
KLL_K = 2048

# Frequent-items sketch size: the count error is under 0.05% of all rows.
MAX_TRACKED_ACCOUNTS = 6000

# Sketches are merged in this many groups first, so that no task receives one from every scan task.
MERGE_GROUPS = 64

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

DAY_SKETCH_SCHEMA = columns(coll_day=DATE, log_rows=LONG, sketch=BinaryType())


def sketch_levied_accounts(bank: Bank) -> DataFrame:
    """Count log rows and build a HyperLogLog sketch of their accounts for each collection day."""
    collections = bank.collections.dropna(subset=["foracid", "coll_date"])
    return collections.groupBy(day_of("coll_date").alias("coll_day")).agg(
        count("*").alias("log_rows"),
        hll_sketch_agg("foracid", HLL_LG_CONFIG_K).alias("sketch"),
    )


def _sketch_merge_exprs() -> list[Column]:
    """Return aggregate expressions for total log rows and estimated distinct accounts.

    An unmerged sketch's estimate depends on insertion order; a self-union removes that dependency.
    """
    merged_sketch = hll_union_agg("sketch")
    distinct_accounts = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return [F.sum("log_rows").alias("log_rows"), distinct_accounts.alias("accounts")]


def estimate_date_range(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the log row count and estimated distinct accounts for an inclusive date range."""
    return daily_sketches.where(col("coll_day").between(start_date, end_date)).agg(
        *_sketch_merge_exprs()
    )


def estimate_periods(daily_sketches: DataFrame) -> DataFrame:
    """Return log row counts and estimated distinct accounts at 'DAY', 'WEEK' and 'ALL' grain."""
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'DAY' WHEN 1 THEN 'WEEK' ELSE 'ALL' END"
    )
    return (
        daily_sketches.withColumns(
            {"week": week_start("coll_day"), "day": col("coll_day")}
        )
        .rollup("week", "day")
        .agg(
            grain.alias("grain"),
            F.min("coll_day").alias("first_day"),
            *_sketch_merge_exprs(),
        )
        .withColumn("period_start", coalesce("day", "week", "first_day"))
        .select("grain", "period_start", "log_rows", "accounts")
    )


def estimate_amount_quantiles(receipts: DataFrame) -> DataFrame:
    """Compute exact count, min and max, and approximate `QUANTILES`, by category and account type.

    The sketch stores integer minor units (hundredths) rather than floating-point numbers, so each
    estimate is an amount that occurs in the data.
    """
    sketch = kll_sketch_agg_bigint((col("amount") * 100).cast("bigint"), KLL_K)
    quantiles = (
        (
            kll_sketch_get_quantile_bigint("sketch", lit(probability)).cast(
                "decimal(20,0)"
            )
            / 100
        )
        .cast(AMOUNT)
        .alias(name)
        for name, probability in QUANTILES.items()
    )
    return (
        receipts.groupBy("category", "account_type")
        .agg(
            count("*").alias("receipts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            sketch.alias("sketch"),
        )
        .select(
            "category",
            "account_type",
            "receipts",
            "min_amount",
            *quantiles,
            "max_amount",
        )
    )


def estimate_busiest_accounts(bank: Bank, min_share: float = 0.005) -> DataFrame:
    """Find accounts with at least ``min_share`` of all ledger rows and estimate their row counts.

    Only sketches are shuffled, not per-account counts. The cutoff is lowered by the sketch's
    maximum error to avoid false negatives.
    """
    max_error = 2.7 / MAX_TRACKED_ACCOUNTS
    agg_exprs = [
        expr(f"approx_top_k_accumulate(acid, {MAX_TRACKED_ACCOUNTS}) AS sketch"),
        count("*").alias("legs"),
    ]
    merge_group = pmod(spark_partition_id(), MERGE_GROUPS).alias("group")
    partial_sketches = bank.ledger.groupBy(merge_group).agg(*agg_exprs).drop("group")
    # Spark fails when a task has no sketches to combine, so add an empty one and use one partition.
    all_sketches = partial_sketches.union(
        bank.ledger.limit(0).agg(*agg_exprs)
    ).repartition(1)
    heavy_hitters = (
        all_sketches.agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ACCOUNTS}) AS sketch"),
            F.sum("legs").alias("total_legs"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_ACCOUNTS})) AS (acid, legs)",
            "total_legs",
        )
        .where(col("legs") >= col("total_legs") * (min_share - max_error))
    )
    account_lookup = bank.core_accounts.join(heavy_hitters, "acid", "left_semi")
    return heavy_hitters.join(account_lookup, "acid", "left").select(
        "acid", "foracid", "legs", "total_legs"
    )
