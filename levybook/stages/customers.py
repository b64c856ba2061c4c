"""Resolve duplicate and conflicting lookup rows to one row per customer, branch and account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from levybook.functions.accounts import is_null_literal
from levybook.operators.joins import build_lookup_table
from levybook.rules import UNKNOWN_STATE
from levybook.sources.bank import Bank
from levybook.sources.schemas import TEXT, columns

ACCOUNT_SCHEMA = columns(
    account_no=TEXT,
    internal_acid=TEXT,
    customer_id=TEXT,
    account_name=TEXT,
    account_type=TEXT,
    currency=TEXT,
    sol_id=TEXT,
    state=TEXT,
    segment=TEXT,
    bvn=TEXT,
)


def select_customer_bvns(bvns: DataFrame) -> DataFrame:
    """Select each customer's maximum BVN under the two rules used by the regulatory return.

    ``strict_bvn``, used for senders, ignores the literal string 'NULL'. ``lenient_bvn``, used for
    receivers, includes it, so 'NULL' takes precedence over any numeric BVN.
    """
    return bvns.groupBy("customer_id").agg(
        F.max(when(~is_null_literal("bvn"), col("bvn"))).alias("strict_bvn"),
        F.max("bvn").alias("lenient_bvn"),
    )


def get_accounts_with_bvns(bank: Bank) -> DataFrame:
    """Return the local accounts with both BVN columns from `select_customer_bvns`.

    Spark eliminates this join if neither column is used. Packing them into an array stops them
    being pruned separately, so senders and receivers reuse one aggregate. Rebalancing decouples
    the join from that aggregate's partitioning, so a skewed customer key can be split.
    """
    packed_bvns = select_customer_bvns(bank.bvns).selectExpr(
        "customer_id", "array(strict_bvn, lenient_bvn) AS two"
    )
    return bank.local_accounts.join(
        packed_bvns.hint("rebalance"), "customer_id", "left"
    ).selectExpr("* EXCEPT (two)", "two[0] AS strict_bvn", "two[1] AS lenient_bvn")


def count_customer_records(bank: Bank) -> DataFrame:
    """Count the corporate and individual records for each customer."""
    return build_lookup_table(
        bank.customer_records,
        ["customer_id"],
        expr("count(corp_id) AS corporate_records"),
        expr("count_if(corp_id IS NULL) AS individual_records"),
    )


def with_segment(df: DataFrame, bank: Bank) -> DataFrame:
    """Add each customer's ``segment``. A customer with any corporate record is corporate."""
    segment = (
        when(col("corporate_records") > 0, "CORPORATE")
        .when(col("individual_records") > 0, "INDIVIDUAL")
        .otherwise("UNKNOWN")
    )
    joined_df = df.join(count_customer_records(bank), "customer_id", "left")
    return joined_df.withColumn("segment", segment).drop(
        "corporate_records", "individual_records"
    )


def with_state(
    df: DataFrame, bank: Bank, branch_col: str = "sol_id", output_col: str = "state"
) -> DataFrame:
    """Add each branch's state, using the maximum if several are listed and 'NA' if none is."""
    branches = bank.branches.withColumnRenamed("sol_id", branch_col)
    states = build_lookup_table(
        branches, [branch_col], F.max("state").alias(output_col)
    )
    return df.join(states, branch_col, "left").fillna(UNKNOWN_STATE, output_col)


def build_account_dimension(bank: Bank) -> DataFrame:
    """Build one row per local account, with branch, state, customer segment and BVN."""
    accounts = with_state(with_segment(get_accounts_with_bvns(bank), bank), bank)
    return accounts.withColumnRenamed("strict_bvn", "bvn").selectExpr(
        *ACCOUNT_SCHEMA.names
    )
