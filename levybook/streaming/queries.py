"""Entry points that run each streaming job over all available source extracts.

Each job stores its tables and checkpoint in ``output_dir``, which defaults to a new path in the
shared checkpoint directory. Rerunning with the same ``output_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from levybook.sources.bank import Bank
from levybook.storage.scratch import generate_scratch_path
from levybook.streaming.bursts import ReceiptBursts
from levybook.streaming.charges import ChargePairs, DetailLoad, OriginLinks
from levybook.streaming.job import StreamJob
from levybook.streaming.totals import CollectionStatus, HourlyLevy, StateTotals


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    root = output_dir or generate_scratch_path(spark, "stream")
    return job(Bank.from_parquet(spark, data_dir), root).catch_up(data_dir)


def stream_levy_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the levy credited to each levy account by hour."""
    return _run_stream_job(HourlyLevy, spark, data_dir, output_dir)


def stream_charge_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair levy credits with their debit legs, regardless of arrival order."""
    return _run_stream_job(ChargePairs, spark, data_dir, output_dir)


def stream_origin_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link charges to their receipts, streaming both the ledger and the collection log."""
    return _run_stream_job(OriginLinks, spark, data_dir, output_dir)


def stream_detail_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the detail table incrementally from the collection log."""
    return _run_stream_job(DetailLoad, spark, data_dir, output_dir)


def stream_state_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals of the levy collected per day and state."""
    return _run_stream_job(StateTotals, spark, data_dir, output_dir)


def stream_collection_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the current collection status of every receipt as attempts and retries arrive."""
    return _run_stream_job(CollectionStatus, spark, data_dir, output_dir)


def stream_receipt_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when an account receives a quick burst of credits under the threshold."""
    return _run_stream_job(ReceiptBursts, spark, data_dir, output_dir)
