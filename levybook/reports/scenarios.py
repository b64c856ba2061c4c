"""What-if analysis of levy revenue under alternative rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct

from levybook.sources.bank import Bank
from levybook.stages.liability import get_credits_at_least, filter_liable_receipts

THRESHOLDS = (1_000, 5_000, 10_000, 20_000, 50_000, 100_000)


def compare_thresholds(bank: Bank, thresholds: Sequence[int] = THRESHOLDS) -> DataFrame:
    """Count the liable receipts and accounts at each threshold, and compute the resulting levy.

    All thresholds are counted in one per-account aggregation, so the ledger is scanned only once.
    A threshold that no receipt meets produces a row of zeros.
    """
    receipts = filter_liable_receipts(bank, get_credits_at_least(bank, min(thresholds)))
    indexed_thresholds = list(enumerate(sorted(set(thresholds))))
    account_counts = receipts.groupBy("account_no").agg(
        *(
            count_if(col("amount") >= threshold).alias(f"n{i}")
            for i, threshold in indexed_thresholds
        )
    )
    totals = (
        struct(
            lit(threshold).alias("threshold"),
            expr(f"coalesce(sum(n{i}), 0) AS receipts"),
            expr(f"count_if(n{i} > 0) AS accounts"),
        )
        for i, threshold in indexed_thresholds
    )
    return (
        account_counts.agg(array(*totals).alias("totals"))
        .select(inline("totals"))
        .withColumn("levy", col("receipts") * bank.rules.levy)
    )
