"""Entry points that run the network analyses on a directory of source extracts."""

from pyspark.sql import DataFrame, SparkSession

from levybook.network.flows import find_rings, rank_accounts, trace_foreign_funds
from levybook.network.identities import group_identities, aggregate_levies_by_party
from levybook.network.transfers import find_split_transfers, extract_transfers
from levybook.sources.bank import Bank
from levybook.stages.receipts import build_levied_receipts


def customer_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers between the bank's customer accounts, whether levied or not."""
    return extract_transfers(Bank.from_parquet(spark, data_dir))


def split_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payers who split a payment into several transfers below the levy threshold."""
    bank = Bank.from_parquet(spark, data_dir)
    return find_split_transfers(bank, extract_transfers(bank))


def payment_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer account's PageRank centrality in the transfer graph."""
    return rank_accounts(extract_transfers(Bank.from_parquet(spark, data_dir)))


def foreign_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer accounts reachable by foreign funds, with hop count and earliest arrival."""
    bank = Bank.from_parquet(spark, data_dir)
    return trace_foreign_funds(bank, extract_transfers(bank))


def payment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by cycles of large transfers."""
    return find_rings(extract_transfers(Bank.from_parquet(spark, data_dir)))


def bvn_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records that share BVNs, directly or transitively."""
    return group_identities(Bank.from_parquet(spark, data_dir))


def party_levy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the levy paid by each party across all of its customer records."""
    bank = Bank.from_parquet(spark, data_dir)
    return aggregate_levies_by_party(bank, build_levied_receipts(bank))
