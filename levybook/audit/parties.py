"""Data quality checks for reported senders and bank verification numbers (BVNs)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
)

from levybook.functions.accounts import is_valid_bvn, is_null_literal
from levybook.functions.money import DEBIT, total
from levybook.operators.joins import build_lookup_table
from levybook.sources.bank import Bank
from levybook.sources.schemas import LOCAL_TRANSACTION_KEY
from levybook.stages.customers import with_state
from levybook.stages.legs import expand_legs
from levybook.stages.receipts import build_detail_rows


def find_ambiguous_senders(bank: Bank, links: DataFrame) -> DataFrame:
    """Compare the reported sender to the largest payer in levied transactions with 2+ payers."""
    transaction_key = ["run_date", *LOCAL_TRANSACTION_KEY]
    legs = expand_legs(bank, links, "part_tran_type", "tran_amt")
    payers = legs.where(DEBIT).groupBy(*transaction_key, "acid", "foracid")
    return (
        payers.agg(total("tran_amt").alias("paid"))
        .groupBy(*transaction_key)
        .agg(
            count_distinct("acid").alias("debited_accounts"),
            expr("max(struct(foracid, paid)) AS reported"),
            expr("max(struct(paid, foracid)) AS largest"),
        )
        .where("debited_accounts > 1")
        .selectExpr(
            *transaction_key,
            "debited_accounts",
            "reported.foracid AS reported_sender",
            "reported.paid AS reported_amount",
            "largest.foracid AS largest_payer",
            "largest.paid AS largest_amount",
            "reported.foracid = largest.foracid AS agrees",
        )
    )


def measure_bvn_coverage(bank: Bank, receipts: DataFrame) -> DataFrame:
    """Count receipts per state by the quality of their reported BVNs.

    A receipt is ``repairable`` if its receiver has a valid BVN but an invalid one was reported.
    """
    valid_bvns = bank.bvns.where(is_valid_bvn("bvn")).toDF("receiver_customer", "bvn")
    bvn_counts = build_lookup_table(
        valid_bvns, ["receiver_customer"], count("*").alias("valid_bvns")
    )
    detail = build_detail_rows(bank, receipts, "receiver_customer", "receiver_branch")
    is_valid = is_valid_bvn("receiving_bvn")
    is_null_text = is_null_literal("receiving_bvn")
    metrics = {
        "receipts": lit(True),
        "receiver_valid": is_valid,
        "receiver_missing": isnull("receiving_bvn"),
        "receiver_null_text": is_null_text,
        "receiver_malformed": ~is_valid & ~is_null_text,
        "repairable": ~is_valid & isnotnull("valid_bvns"),
        "sender_unverified": isnotnull("sender_account_number")
        & ~is_valid_bvn("sender_bvn"),
    }
    per_branch = (
        detail.join(bvn_counts, "receiver_customer", "left")
        .groupBy("receiver_branch")
        .agg(*(count_if(condition).alias(name) for name, condition in metrics.items()))
    )
    per_state = with_state(per_branch, bank, "receiver_branch").groupBy("state")
    return per_state.agg(*(F.sum(name).alias(name) for name in metrics))
