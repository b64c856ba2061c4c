"""Summary reports filed with the detail report: by state, by category and date, and overall."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from levybook.functions.money import TOTAL
from levybook.rules import UNKNOWN_STATE
from levybook.sources.bank import Bank
from levybook.sources.schemas import DATE, LONG, TEXT, columns
from levybook.stages.customers import count_customer_records
from levybook.stages.merchants import FRACTIONAL_COUNT, aggregate_merchant_totals

STATE_REPORT_SCHEMA = columns(
    datee=DATE,
    state=TEXT,
    corporate=LONG,
    individual=LONG,
    transaction_count=LONG,
    cumulative_amount_charged=LONG,
)

SUMMARY_BY_DATE_SCHEMA = columns(
    category=TEXT,
    count_txn=LONG,
    volume_txn=LONG,
    date_of_transaction=DATE,
    week_date=DATE,
)

SUMMARY_TOTAL_SCHEMA = columns(
    category=TEXT, count_txn=FRACTIONAL_COUNT, volume_txn=TOTAL, week_date=DATE
)


def state_report(bank: Bank, detail_df: DataFrame) -> DataFrame:
    """Count corporate and individual detail rows per run date and receiver's state.

    A receipt counts once per combination of matching customer record and branch row, and is
    excluded if it has no customer record. Pre-aggregated counts are multiplied to avoid fan-out.
    """
    receipt_counts_df = detail_df.groupBy(
        "week_date", "receiving_bank_account_number"
    ).count()
    account_counts_df = receipt_counts_df.toDF("datee", "account_no", "receipts")
    branch_totals_df = (
        account_counts_df.join(bank.local_accounts, "account_no")
        .join(count_customer_records(bank), "customer_id")
        .groupBy("datee", "sol_id")
        .agg(
            expr("sum(receipts * corporate_records) AS corporate"),
            expr("sum(receipts * individual_records) AS individual"),
        )
    )
    branch_counts_df = bank.branches.groupBy("sol_id", "state").agg(
        count("*").alias("listings")
    )
    return (
        branch_totals_df.join(branch_counts_df, "sol_id", "left")
        .fillna({"state": UNKNOWN_STATE, "listings": 1})
        .groupBy("datee", "state")
        .agg(
            expr("sum(corporate * listings) AS corporate"),
            expr("sum(individual * listings) AS individual"),
        )
        .withColumn("transaction_count", expr("corporate + individual"))
        .withColumn(
            "cumulative_amount_charged", col("transaction_count") * bank.rules.levy
        )
    )


def summary_by_date(bank: Bank, receipts_df: DataFrame) -> DataFrame:
    """Aggregate receipt count and levy by run date, category and original transaction date."""
    return (
        receipts_df.groupBy("week_date", "category", "date_of_transaction")
        .agg(count("*").alias("count_txn"))
        .withColumn("volume_txn", col("count_txn") * bank.rules.levy)
        .selectExpr(*SUMMARY_BY_DATE_SCHEMA.names)
    )


def summary_total(
    bank: Bank, receipts_df: DataFrame, run_dates_df: DataFrame
) -> DataFrame:
    """Aggregate receipt count and levy by run date and category, and union the merchant totals."""
    receipt_totals_df = receipts_df.groupBy("week_date", "category").agg(
        count("*").cast(FRACTIONAL_COUNT).alias("count_txn"),
        (count("*") * bank.rules.levy).cast(TOTAL).alias("volume_txn"),
    )
    return aggregate_merchant_totals(bank, run_dates_df).unionByName(receipt_totals_df)
