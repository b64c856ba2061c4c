"""Entry points that train and apply the models on a directory of source extracts.

Models that take a ``run_date`` train on data up to and including that date, which defaults to
yesterday.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.dates import ONE_DAY, parse_run_date
from levybook.models.corporate import score_corporate_customers
from levybook.models.failures import score_collection_failures
from levybook.models.forecast import forecast_collections
from levybook.models.narratives import (
    score_unlisted_accounts,
    score_interbank_narratives,
)
from levybook.models.outliers import score_unusual_receipts
from levybook.models.segments import segment_receivers
from levybook.reports.states import count_collections_by_account
from levybook.sources.bank import Bank
from levybook.stages.links import normalize_log_dates
from levybook.stages.receipts import build_levied_receipts
from levybook.storage.scratch import materialize


def corporate_customer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each customer is corporate from their banking behaviour."""
    return score_corporate_customers(Bank.from_parquet(spark, data_dir))


def collection_failure_model(
    spark: SparkSession, data_dir: str, run_date: date | str | None = None
) -> DataFrame:
    """Predict the risk that same-day levy collection fails for each receipt after ``run_date``."""
    cutoff_date = parse_run_date(run_date) + ONE_DAY
    return score_collection_failures(Bank.from_parquet(spark, data_dir), cutoff_date)


def interbank_narrative_model(
    spark: SparkSession, data_dir: str, run_date: date | str | None = None
) -> DataFrame:
    """Predict from narratives the probability that each credit after ``run_date`` is interbank."""
    cutoff_date = parse_run_date(run_date) + ONE_DAY
    return score_interbank_narratives(Bank.from_parquet(spark, data_dir), cutoff_date)


def unlisted_clearing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unlisted house accounts whose payment narratives resemble interbank credits."""
    return score_unlisted_accounts(Bank.from_parquet(spark, data_dir))


def state_levy_forecast(
    spark: SparkSession, data_dir: str, run_date: date | str | None = None
) -> DataFrame:
    """Return forecast and actual daily collections per state for the week after ``run_date``."""
    bank = Bank.from_parquet(spark, data_dir)
    collections = normalize_log_dates(
        bank.collections.where("coll_date IS NOT NULL")
    ).distinct()
    account_counts = count_collections_by_account(bank, collections)
    daily_counts = account_counts.groupBy("state", "coll_day").agg(
        F.sum("n").alias("collections")
    )
    return forecast_collections(materialize(daily_counts), parse_run_date(run_date))


def receiver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster levied accounts into six segments by receipt frequency, amount and channel."""
    return segment_receivers(build_levied_receipts(Bank.from_parquet(spark, data_dir)))


def unusual_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score levied receipts for account-level anomalies in amount, hour, channel and sender."""
    return score_unusual_receipts(
        build_levied_receipts(Bank.from_parquet(spark, data_dir))
    )
