"""Intermediate stage queries for all business dates, over a directory of source extracts."""

from pyspark.sql import DataFrame, SparkSession

from levybook.sources.bank import Bank
from levybook.stages.customers import select_customer_bvns
from levybook.stages.legs import classify_sources, expand_legs, profile_senders
from levybook.stages.merchants import parse_settlement_dates, aggregate_merchant_totals
from levybook.stages.receipts import (
    materialize_all_links,
    build_detail_rows,
    build_levied_receipts,
)


def original_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all live legs of levied transactions, with local account and customer."""
    bank = Bank.from_parquet(spark, data_dir)
    return expand_legs(bank, materialize_all_links(bank))


def customer_bvn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's BVN under the sender (strict) and receiver (lenient) rules."""
    return select_customer_bvns(Bank.from_parquet(spark, data_dir).bvns)


def sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender of each levied transaction, with customer ID, account name and BVN."""
    bank = Bank.from_parquet(spark, data_dir)
    return profile_senders(bank, materialize_all_links(bank))


def transaction_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each levied transaction by whether it came from another bank."""
    bank = Bank.from_parquet(spark, data_dir)
    return classify_sources(bank, materialize_all_links(bank))


def classified_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail row for each levied receipt, with its category."""
    bank = Bank.from_parquet(spark, data_dir)
    return build_detail_rows(bank, build_levied_receipts(bank), "category")


def merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levy totals settled in bulk by card and web merchants per business date."""
    bank = Bank.from_parquet(spark, data_dir)
    return aggregate_merchant_totals(bank, bank.business_dates)


def settlement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant credit with the settlement date parsed from its narrative."""
    return parse_settlement_dates(Bank.from_parquet(spark, data_dir))
