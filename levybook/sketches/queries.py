"""Approximate queries over a directory of source extracts."""

from pyspark.sql import DataFrame, SparkSession

from levybook.sketches import estimates
from levybook.sources.bank import Bank
from levybook.stages.receipts import build_levied_receipts
from levybook.storage.scratch import generate_scratch_path
from levybook.storage.tables import PartitionedTable


def approx_levied_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct levied accounts per day, per week and overall."""
    path = f"{output_dir or generate_scratch_path(spark, 'sketches')}/levied_accounts"
    table = PartitionedTable(spark, path, estimates.DAY_SKETCH_SCHEMA, "coll_day")
    table.replace(estimates.sketch_levied_accounts(Bank.from_parquet(spark, data_dir)))
    return estimates.estimate_periods(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of levied receipt amounts per category and account type."""
    return estimates.estimate_amount_quantiles(
        build_levied_receipts(Bank.from_parquet(spark, data_dir))
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with a large share of all ledger legs, along with estimated counts."""
    return estimates.estimate_busiest_accounts(Bank.from_parquet(spark, data_dir))
