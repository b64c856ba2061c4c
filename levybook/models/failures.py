"""Predict which receipts will fail same-day levy collection."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from levybook.functions.money import CREDIT
from levybook.models.classifier import fit_probability_expression
from levybook.sources.bank import Bank
from levybook.sources.schemas import LOCAL_LEG_JOIN_KEY
from levybook.stages.customers import with_segment
from levybook.stages.links import RECEIPT_KEY, get_receipt_attempts
from levybook.storage.scratch import materialize

FEATURES = {
    "no ledger leg": "tran_amt IS NULL",
    "amount": "ln(1 + abs(tran_amt))",
    "entered after its day": "CAST(rcre_time AS DATE) > tran_date",
    "entered in the small hours": "hour(coalesce(rcre_time, tran_time)) < 6",
    "entered late in the evening": "hour(coalesce(rcre_time, tran_time)) >= 21",
    "savings account": "account_type = 'SBA'",
    "overdraft account": "account_type = 'ODA'",
    "unknown account type": "account_type IS NULL",
    "firm": "segment = 'CORPORATE'",
    "earlier receipts": "ln(1 + earlier_receipts)",
    # Log odds, smoothed with a prior of one failure in six receipts and centred on that prior.
    "earlier odds of failure": (
        "ln(5 * (earlier_failures + 1) / (earlier_receipts - earlier_failures + 5))"
    ),
}


def build_receipt_features(bank: Bank) -> DataFrame:
    """Return each logged receipt with its ``failed`` label and features known before any attempt.

    Account history is aggregated by day before the running sum, so each account's window
    partition holds only one row per day.
    """
    outcomes = (
        get_receipt_attempts(bank.log)
        .groupBy(*RECEIPT_KEY)
        .agg(
            expr(
                "int(count_if(coll_flg = 'Y' AND coll_day <= tran_date) = 0) AS failed"
            ),
            F.min("tran_time").alias("tran_time"),
        )
    )
    history_window = Window.partitionBy("foracid").orderBy("tran_date")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    account_history = (
        outcomes.groupBy("foracid", "tran_date")
        .agg(count("*").alias("receipts"), F.sum("failed").alias("failures"))
        .select(
            "foracid",
            "tran_date",
            F.sum("receipts").over(history_window).alias("earlier_receipts"),
            F.sum("failures").over(history_window).alias("earlier_failures"),
        )
    )
    credits = bank.ledger.where(CREDIT).where(col("bank_id") == bank.rules.country)
    legs = credits.select(*LOCAL_LEG_JOIN_KEY, "tran_amt", "rcre_time")
    accounts = with_segment(bank.local_accounts, bank).selectExpr(
        "account_no AS foracid", "account_type", "segment"
    )
    return (
        outcomes.join(legs, LOCAL_LEG_JOIN_KEY, "left")
        .distinct()
        .join(account_history, ["foracid", "tran_date"])
        .join(accounts, "foracid", "left")
    )


def score_collection_failures(bank: Bank, cutoff_date: date) -> DataFrame:
    """Train on receipts before ``cutoff_date`` and predict the failure probability of the rest."""
    receipts = materialize(build_receipt_features(bank))
    is_training = col("tran_date") < cutoff_date
    train_df = receipts.where(is_training).selectExpr(
        "*", "failed AS label", "1 AS weight"
    )
    score = fit_probability_expression(train_df, FEATURES, penalty=0.001)
    return receipts.where(~is_training).select(
        *RECEIPT_KEY, "failed", score.alias("score")
    )
