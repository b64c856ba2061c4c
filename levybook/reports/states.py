"""Reports by state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull

from levybook.functions.dates import week_start
from levybook.functions.money import total
from levybook.operators.ranking import top_n_per_group
from levybook.sources.bank import Bank
from levybook.stages.customers import with_segment, with_state

STATE_FIGURES = (
    "corporate",
    "individual",
    "transaction_count",
    "cumulative_amount_charged",
)


def roll_up_weeks(state_reports: DataFrame) -> DataFrame:
    """Roll up daily state reports by week and state; ``level`` marks weekly and grand totals."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'STATE' WHEN 1 THEN 'WEEK' ELSE 'TOTAL' END"
    )
    return (
        state_reports.withColumn("week_start", week_start("datee"))
        .rollup("week_start", "state")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in STATE_FIGURES))
        .select("level", "week_start", "state", *STATE_FIGURES)
    )


def rank_customers(bank: Bank, receipts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by levied receipt count in each state."""
    customer_receipts = receipts.where(
        col("receiver_customer") != bank.rules.house_customer
    )
    customer_totals = (
        with_state(customer_receipts, bank, "receiver_branch")
        .groupBy("state", col("receiver_customer").alias("customer_id"))
        .agg(count("*").alias("receipts"), total("amount").alias("amount_received"))
    )
    order_by = [desc("receipts"), desc("amount_received"), "customer_id"]
    return top_n_per_group(customer_totals, ["state"], order_by, top_n).select(
        "state",
        "position",
        "customer_id",
        "receipts",
        "amount_received",
        (col("receipts") * bank.rules.levy).alias("levy"),
    )


def sum_state_flows(bank: Bank, receipts: DataFrame) -> DataFrame:
    """Aggregate levied receipts by sender state and receiver state.

    Cash and transfers from other banks have no sending customer and are labelled 'EXTERNAL'.
    ``share`` is the fraction of the receiving state's receipt count.
    """
    branch_flows = receipts.groupBy(
        "sender_branch",
        "receiver_branch",
        isnull("sender_account_number").alias("external"),
    ).agg(count("*").alias("receipts"), total("amount").alias("amount"))
    enriched_flows = with_state(branch_flows, bank, "sender_branch", "sender_state")
    enriched_flows = with_state(
        enriched_flows, bank, "receiver_branch", "receiver_state"
    )
    state_receipt_count = F.sum("receipts").over(Window.partitionBy("receiver_state"))
    return (
        enriched_flows.withColumn(
            "sender_state", expr("if(external, 'EXTERNAL', sender_state)")
        )
        .groupBy("sender_state", "receiver_state")
        .agg(F.sum("receipts").alias("receipts"), total("amount").alias("amount"))
        .withColumn("share", col("receipts") / state_receipt_count)
    )


def count_collections_by_account(bank: Bank, collections: DataFrame) -> DataFrame:
    """Return the row count ``n`` per ``foracid`` and ``coll_day``, with customer and state.

    Unlike the filed report, this counts every row exactly once, even for unknown accounts.
    """
    accounts = bank.local_accounts.selectExpr(
        "account_no AS foracid", "customer_id", "sol_id"
    )
    account_counts = collections.groupBy("coll_day", "foracid").agg(
        count("*").alias("n")
    )
    return with_state(account_counts.join(accounts, "foracid", "left"), bank)


def count_collections(bank: Bank, collections: DataFrame) -> DataFrame:
    """Aggregate collections and their levy by day and state, with a count per customer segment."""
    enriched_counts = with_segment(
        count_collections_by_account(bank, collections), bank
    )
    return enriched_counts.groupBy("coll_day", "state").agg(
        *(
            expr(f"sum(if(segment = '{segment}', n, 0))").alias(segment.lower())
            for segment in ("CORPORATE", "INDIVIDUAL", "UNKNOWN")
        ),
        F.sum("n").alias("collections"),
        (F.sum("n") * bank.rules.levy).alias("levy"),
    )
