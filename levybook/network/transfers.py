"""Extract customer transfers and detect payments split to stay below the levy threshold."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from levybook.functions.money import CREDIT, DEBIT, TOTAL
from levybook.operators.joins import build_lookup_table
from levybook.operators.running import compute_rolling_totals
from levybook.sources.bank import Bank
from levybook.sources.schemas import LEG_KEY, TRANSACTION_JOIN_KEY

ACCOUNT_PAIR_KEY = ["payer_acid", "payee_acid"]


def extract_transfers(bank: Bank) -> DataFrame:
    """Return live customer credits where the only debited account is another customer account."""
    grouped_debits = bank.live_legs.where(DEBIT).groupBy(*TRANSACTION_JOIN_KEY)
    payers = (
        grouped_debits.agg(
            F.min("acid").alias("payer_acid"), F.max("acid").alias("last_acid")
        )
        .where("payer_acid = last_acid")
        .drop("last_acid")
        .join(_get_account_owners(bank, "payer"), "payer_acid")
    )
    credits = bank.live_legs.where(CREDIT).selectExpr(
        *LEG_KEY, "rcre_time", "acid AS payee_acid", "tran_amt AS amount"
    )
    return (
        credits.distinct()
        .join(payers, TRANSACTION_JOIN_KEY)
        .where("payee_acid != payer_acid")
        .join(_get_account_owners(bank, "payee"), "payee_acid")
        .selectExpr(
            *LEG_KEY,
            "rcre_time",
            *ACCOUNT_PAIR_KEY,
            "payer_customer",
            "payee_customer",
            "amount",
        )
    )


def _get_account_owners(bank: Bank, role: str) -> DataFrame:
    return bank.customer_accounts.selectExpr(
        f"acid AS {role}_acid", f"cif_id AS {role}_customer"
    )


def find_split_transfers(
    bank: Bank,
    transfers: DataFrame,
    lookback: timedelta = timedelta(hours=24),
    min_transfers: int = 3,
) -> DataFrame:
    """Find the largest suspected split payment for each payer and payee.

    A split payment is at least ``min_transfers`` transfers between different customers within a
    rolling ``lookback`` window, each below the levy threshold but together reaching it. Ties on
    total amount go to the earliest window.
    """
    threshold = bank.rules.threshold
    small_transfers = transfers.where(
        "amount > 0 AND payer_customer != payee_customer"
    ).where(col("amount") < threshold)
    rolling_totals = compute_rolling_totals(
        small_transfers, ACCOUNT_PAIR_KEY, "rcre_time", "amount", lookback
    )
    largest_splits = build_lookup_table(
        rolling_totals.where(
            (col("events") >= min_transfers) & (col("total") >= threshold)
        ),
        ACCOUNT_PAIR_KEY,
        expr(
            "min(struct(-total AS rank, rcre_time AS last_time, events, total)) AS run"
        ),
    ).select(*ACCOUNT_PAIR_KEY, "run.*")
    last_time = col("last_time")
    return (
        rolling_totals.select(*ACCOUNT_PAIR_KEY, "rcre_time")
        .join(largest_splits, ACCOUNT_PAIR_KEY)
        .where(col("rcre_time").between(last_time - lit(lookback), last_time))
        .groupBy(*ACCOUNT_PAIR_KEY, "events", "total", "last_time")
        .agg(F.min("rcre_time").alias("first_time"))
        .select(
            *ACCOUNT_PAIR_KEY,
            col("events").alias("transfers"),
            col("total").cast(TOTAL),
            "first_time",
            "last_time",
        )
    )
