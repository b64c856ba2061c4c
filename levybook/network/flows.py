"""Analyze the flow of funds through the transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from levybook.functions.money import CREDIT, total
from levybook.operators.components import strong_components
from levybook.operators.joins import build_lookup_table
from levybook.operators.walks import find_earliest_arrivals, page_rank
from levybook.sources.bank import Bank
from levybook.sources.schemas import TRANSACTION_JOIN_KEY
from levybook.stages.legs import find_transactions_debiting
from levybook.storage.scratch import materialize


def _to_edges(transfers: DataFrame, *columns: str) -> DataFrame:
    return transfers.selectExpr("payer_acid AS src", "payee_acid AS dst", *columns)


def rank_accounts(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's distinct payer and payee counts and its PageRank by transfer count."""
    return page_rank(_to_edges(transfers), iterations, damping).selectExpr(
        "node AS acid", "in_degree AS payers", "out_degree AS payees", "score"
    )


def trace_foreign_funds(bank: Bank, transfers: DataFrame) -> DataFrame:
    """Find the customer accounts that funds from correspondent accounts could have reached.

    Paths are time-respecting: funds can only be forwarded after they arrive. ``hops`` is the
    minimum number of transfers, and ``first_reached`` is the earliest arrival by any path.
    """
    foreign_transactions = find_transactions_debiting(
        bank, bank.rules.correspondent_accounts
    )
    source_nodes = (
        bank.live_legs.where(CREDIT)
        .groupBy(*TRANSACTION_JOIN_KEY, "acid")
        .agg(F.min("rcre_time").alias("rcre_time"))
        .join(foreign_transactions, TRANSACTION_JOIN_KEY, "left_semi")
        .join(bank.customer_accounts, "acid", "left_semi")
        .selectExpr("acid AS node", "rcre_time AS arrival")
    )
    arrivals = find_earliest_arrivals(
        source_nodes, _to_edges(transfers, "rcre_time AS time")
    )
    return arrivals.selectExpr("node AS acid", "hops", "arrival AS first_reached")


def find_rings(transfers: DataFrame, min_amount: int = 1_000_000) -> DataFrame:
    """Find accounts in payment rings: strongly connected components of large transfers."""
    edges = materialize(
        _to_edges(transfers.where(col("amount") >= min_amount), "amount")
    )
    members = materialize(strong_components(edges).toDF("acid", "ring_id"))
    ring_edges = edges.join(members.withColumnRenamed("acid", "src"), "src").join(
        members.withColumnRenamed("acid", "dst"), ["dst", "ring_id"]
    )
    ring_stats = build_lookup_table(
        ring_edges,
        ["ring_id"],
        count_distinct("src").alias("ring_size"),
        count("*").alias("ring_transfers"),
        total("amount").alias("ring_amount"),
    )
    return members.join(ring_stats, "ring_id").select("acid", *ring_stats.columns)
