"""Daily trends in levy volume and collection delay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    sequence,
)

from levybook.functions.dates import day_of, seconds_between
from levybook.operators.running import compute_exact_percentiles
from levybook.rules import CATEGORIES
from levybook.sources.bank import Bank
from levybook.stages.links import RECEIPT_KEY, get_receipt_attempts

DELAY_PERCENTILES = {"median_delay": 50, "p95_delay": 95}


def compute_category_trends(bank: Bank, receipts: DataFrame) -> DataFrame:
    """Count daily receipts by category, with week-over-week change and a seven-day moving average.

    The windows run after aggregation, over one row per day. Missing calendar days are zero-filled
    by exploding each date's range up to the next date, so the receipts are scanned only once.
    """
    count_exprs = {
        name.lower(): count_if(col("category") == name) for name in CATEGORIES
    }
    count_exprs["total"] = count("*")
    date_window = Window.orderBy("week_date")
    range_end = coalesce(date_sub(lead("week_date").over(date_window), 1), "week_date")
    daily_counts = (
        receipts.groupBy("week_date")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumn("covers_until", range_end)
        .withColumn("day", explode(sequence("week_date", "covers_until")))
        .selectExpr(
            "day AS calendar_day",
            *(f"if(day = week_date, {name}, 0) AS {name}" for name in count_exprs),
        )
        .withColumnRenamed("calendar_day", "week_date")
    )
    return daily_counts.withColumns(
        {
            "change_7d": col("total") - lag("total", 7).over(date_window),
            "mean_7d": avg("total").over(date_window.rowsBetween(-6, 0)),
            "levy_to_date": F.sum("total").over(date_window) * bank.rules.levy,
        }
    )


def compute_cohort_metrics(bank: Bank) -> DataFrame:
    """Compute collection counts, timeliness and delay percentiles (in seconds) by receipt date."""
    receipts = (
        get_receipt_attempts(bank.log)
        .groupBy(*RECEIPT_KEY)
        .agg(
            F.min("tran_time").alias("received_at"),
            F.expr("min(coll_date) FILTER (WHERE coll_flg = 'Y') AS collected_at"),
        )
        .select(
            "tran_date",
            datediff(day_of("collected_at"), "tran_date").alias("days"),
            seconds_between(col("received_at"), col("collected_at")).alias("delay"),
        )
    )
    counts = receipts.groupBy("tran_date").agg(
        count("*").alias("receipts"),
        count("delay").alias("collected"),
        F.expr("count_if(days <= 0) AS same_day"),
        F.expr("count_if(days <= 7) AS within_7_days"),
    )
    delays = compute_exact_percentiles(
        receipts, ["tran_date"], "delay", DELAY_PERCENTILES
    )
    return counts.join(delays, "tran_date", "left")
