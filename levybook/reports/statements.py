"""Statements for levy accounts, clearing accounts, merchants and customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    desc,
    expr,
    sort_array,
    trunc,
    when,
    year,
)

from levybook.functions.money import (
    CREDIT,
    DEBIT,
    DEBIT_OR_CREDIT,
    TOTAL,
    count_side_legs,
    sum_side_amount,
    total,
)
from levybook.functions.narratives import extract_first_date
from levybook.operators.joins import filter_by_keys
from levybook.operators.running import with_running_aggregates
from levybook.sources.bank import Bank
from levybook.sources.schemas import LEG_KEY
from levybook.stages.merchants import get_merchant_credits

STATEMENT_ORDER = ["tran_date", "rcre_time", "bank_id", "tran_id", "part_tran_srl_num"]


def list_levy_balances(bank: Bank) -> DataFrame:
    """Return each live leg of the levy accounts with its line number and running balance."""
    legs = filter_by_keys(
        bank.live_legs.where(DEBIT_OR_CREDIT), bank.levy_accounts, "acid"
    )
    lines = legs.selectExpr(
        "acid",
        *STATEMENT_ORDER,
        f"if({CREDIT}, tran_amt, -tran_amt) AS signed_amount",
        "1 AS line",
    ).distinct()
    running_sums = {"line_no": "line", "balance": "signed_amount"}
    return with_running_aggregates(
        lines, ["acid"], STATEMENT_ORDER, running_sums
    ).select(
        "acid",
        "line_no",
        *LEG_KEY,
        "rcre_time",
        "signed_amount",
        col("balance").cast(TOTAL),
    )


def _aggregate_daily_debits_credits(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count and sum the daily debits and credits for each of the given accounts."""
    return (
        filter_by_keys(legs.where(DEBIT_OR_CREDIT), accounts, "acid")
        .select("acid", *LEG_KEY, "part_tran_type", "tran_amt")
        .distinct()
        .groupBy("acid", "tran_date")
        .agg(
            count_side_legs(DEBIT).alias("debits"),
            count_side_legs(CREDIT).alias("credits"),
            sum_side_amount(DEBIT).alias("debited"),
            sum_side_amount(CREDIT).alias("credited"),
        )
    )


def age_held_levy(bank: Bank) -> DataFrame:
    """Compute how long each day's levy stayed on its account before it was remitted or refunded.

    Payouts clear the oldest levy first (FIFO). ``cleared_on`` is null while ``still_held`` is
    positive. The windows run over each account's daily aggregates, not its individual legs.
    """
    account_window = Window.partitionBy("acid")
    running_window = account_window.orderBy("tran_date")
    daily_totals = _aggregate_daily_debits_credits(
        bank.live_legs.where("tran_amt > 0"), bank.levy_accounts
    ).select(
        "acid",
        "tran_date",
        "credited",
        F.sum("debited").over(account_window).alias("ever_paid"),
        F.sum("credited").over(running_window).alias("owed"),
        F.sum("debited").over(running_window).alias("paid"),
    )
    running_totals = daily_totals.unpivot(
        daily_totals.columns[:-2], ["owed", "paid"], "kind", "level"
    )
    paid_on = F.min(when(col("kind") == "paid", col("tran_date")))
    outstanding = expr("least(credited, greatest(level - ever_paid, 0))")
    return (
        running_totals.withColumn(
            "paid_on", paid_on.over(account_window.orderBy(desc("level")))
        )
        .where("kind = 'owed' AND credited > 0")
        .withColumn("cleared_on", expr("if(paid_on < tran_date, tran_date, paid_on)"))
        .select(
            "acid",
            "tran_date",
            col("credited").alias("collected"),
            outstanding.cast(TOTAL).alias("still_held"),
            "cleared_on",
            datediff("cleared_on", "tran_date").alias("days_held"),
        )
    )


def sum_clearing_flows(bank: Bank) -> DataFrame:
    """Aggregate daily inflows (debits) and outflows (credits) for each interbank account."""
    accounts = bank.accounts_fitting(bank.rules.interbank_accounts)
    flows = _aggregate_daily_debits_credits(bank.live_legs, accounts).join(
        accounts, "acid"
    )
    return flows.withColumn("net", expr("debited - credited").cast(TOTAL)).selectExpr(
        "acid",
        "tran_date",
        "foracid",
        "debits AS inflow_legs",
        "credits AS outflow_legs",
        "debited AS inflow",
        "credited AS outflow",
        "net",
    )


def sum_settlement_lags(bank: Bank) -> DataFrame:
    """Aggregate merchant credits by booking date and the settlement date in their narrative."""
    settlement_date = extract_first_date("tran_particular").alias("settlement_date")
    return (
        get_merchant_credits(bank)
        .select(*LEG_KEY, "category", "tran_amt", settlement_date)
        .distinct()
        .withColumn("lag_days", datediff("tran_date", "settlement_date"))
        .groupBy("category", "tran_date", "settlement_date", "lag_days")
        .agg(count("*").alias("credits"), total("tran_amt").alias("volume"))
    )


def sum_customer_months(bank: Bank, receipts: DataFrame) -> DataFrame:
    """Aggregate levied receipts by customer and month, with the year-to-date levy.

    Receipts are pre-aggregated by account, so ``collect_list`` receives only one value per
    account. Each year-to-date window partition holds at most twelve rows.
    """
    account_totals = (
        receipts.where("receiver_customer IS NOT NULL")
        .groupBy(
            col("receiver_customer").alias("customer_id"),
            trunc("week_date", "month").alias("month_start"),
            col("receiving_bank_account_number").alias("account"),
        )
        .agg(
            count("*").alias("receipts"),
            total("amount").alias("amount"),
            F.max("amount").alias("largest"),
        )
    )
    ytd_window = Window.partitionBy("customer_id", year("month_start")).orderBy(
        "month_start"
    )
    return (
        account_totals.groupBy("customer_id", "month_start")
        .agg(
            F.sum("receipts").alias("receipts"),
            total("amount").alias("amount_received"),
            F.max("largest").alias("largest_receipt"),
            (F.sum("receipts") * bank.rules.levy).alias("levy"),
            sort_array(collect_list("account")).alias("accounts"),
        )
        .withColumn("levy_year_to_date", F.sum("levy").over(ytd_window))
        .selectExpr("* EXCEPT (accounts)", "accounts")
    )
