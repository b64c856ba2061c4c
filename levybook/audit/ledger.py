"""Reconciliation of debits against credits, and of the ledger against filed reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, greatest, lit

from levybook.functions.dates import day_of
from levybook.functions.money import (
    CREDIT,
    DEBIT,
    DEBIT_OR_CREDIT,
    TOTAL,
    count_side_legs,
    sum_side_amount,
    total,
    sum_or_zero,
)
from levybook.operators.joins import filter_by_keys, union_by_name
from levybook.sources.bank import Bank
from levybook.sources.schemas import LEG_KEY, TRANSACTION_KEY
from levybook.stages.customers import count_customer_records
from levybook.stages.summaries import state_report

LEGS_PER_TASK = 400_000


def find_unbalanced_transactions(
    bank: Bank, legs_per_task: int = LEGS_PER_TASK
) -> DataFrame:
    """Return transactions whose live debit and credit totals differ.

    Spark sizes tasks by compressed bytes, but these narrow rows are many times larger in memory.
    The only shuffle therefore repartitions by transaction key, sizing partitions by leg count.
    """
    legs = bank.live_legs.where(DEBIT_OR_CREDIT).select(
        *LEG_KEY, "part_tran_type", "tran_amt"
    )
    num_partitions = max(
        bank.spark.sparkContext.defaultParallelism, bank.ledger.count() // legs_per_task
    )
    return (
        legs.repartition(num_partitions, *TRANSACTION_KEY)
        .distinct()
        .groupBy(*TRANSACTION_KEY)
        .agg(
            count_side_legs(DEBIT).alias("debit_legs"),
            count_side_legs(CREDIT).alias("credit_legs"),
            sum_side_amount(DEBIT).alias("debit_total"),
            sum_side_amount(CREDIT).alias("credit_total"),
        )
        .where("debit_total != credit_total")
        .withColumn("difference", expr("credit_total - debit_total").cast(TOTAL))
    )


def _get_levy_credits(bank: Bank) -> DataFrame:
    """Return live credits to levy accounts, deduplicated by leg key."""
    credits = filter_by_keys(bank.live_legs.where(CREDIT), bank.levy_accounts, "acid")
    return credits.dropDuplicates(LEG_KEY)


def reconcile_levy(bank: Bank, detail: DataFrame) -> DataFrame:
    """Reconcile levy per business date across the ledger, stored ``detail`` and state report."""
    report = state_report(bank, detail)
    entries = union_by_name(
        bank.business_dates.toDF("run_date"),
        _get_levy_credits(bank).selectExpr(
            "tran_date AS run_date", "tran_amt AS ledger"
        ),
        detail.select(
            col("week_date").alias("run_date"), lit(bank.rules.levy).alias("detail")
        ),
        report.selectExpr("datee AS run_date", "cumulative_amount_charged AS report"),
    )
    totals = (
        sum_or_zero(name).alias(f"{name}_amount")
        for name in ("ledger", "detail", "report")
    )
    return (
        entries.groupBy("run_date")
        .agg(*totals)
        .withColumn("ledger_gap", expr("ledger_amount - detail_amount").cast(TOTAL))
        .withColumn("report_gap", expr("detail_amount - report_amount").cast(TOTAL))
        .withColumn("balanced", expr("ledger_gap = 0 AND report_gap = 0"))
    )


def explain_report_gaps(bank: Bank, receipts: DataFrame) -> DataFrame:
    """Reconcile the ``receipts`` count with the state report's ``reported`` count, per run date.

    The report drops receipts with no customer record (``without_record``). Join fan-out inflates
    its count, first from duplicate customer records (``repeated_records``) and then from duplicate
    branches in the branch-to-state mapping (``repeated_branches``).
    """
    branch_counts = bank.branches.groupBy(
        col("sol_id").alias("receiver_branch")
    ).count()
    record_counts = count_customer_records(bank).selectExpr(
        "customer_id AS receiver_customer",
        "corporate_records + individual_records AS records",
    )
    return (
        receipts.groupBy("week_date", "receiver_customer", "receiver_branch")
        .agg(count("*").alias("n"))
        .join(record_counts, "receiver_customer", "left")
        .join(
            branch_counts.withColumnRenamed("count", "listings"),
            "receiver_branch",
            "left",
        )
        .fillna({"records": 0, "listings": 1})
        .groupBy("week_date")
        .agg(
            expr("sum(n) AS receipts"),
            expr("sum(if(records = 0, n, 0)) AS without_record"),
            expr("sum(n * greatest(records - 1, 0)) AS repeated_records"),
            expr("sum(n * records * (listings - 1)) AS repeated_branches"),
            expr("sum(n * records * listings) AS reported"),
        )
    )


def profile_late_levy(bank: Bank) -> DataFrame:
    """Aggregate each business date's levy credits by how many days late they were entered.

    ``share_entered`` is the cumulative fraction of the date's levy credits visible to a run after
    that many days. It indicates how long a filed date must be reloaded for late-arriving data.
    """
    days_late = greatest(datediff(day_of("rcre_time"), "tran_date"), lit(0))
    date_window = Window.partitionBy("tran_date")
    cumulative_credits = F.sum("credits").over(date_window.orderBy("days_late"))
    return (
        _get_levy_credits(bank)
        .groupBy("tran_date", days_late.alias("days_late"))
        .agg(count("*").alias("credits"), total("tran_amt").alias("amount"))
        .withColumn(
            "share_entered", cumulative_credits / F.sum("credits").over(date_window)
        )
    )
