"""Audits of uncollected levy and gaps in branch collection activity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit

from levybook.functions.money import CREDIT, total
from levybook.operators.joins import build_lookup_table
from levybook.sources.bank import Bank
from levybook.sources.schemas import LOCAL_LEG_JOIN_KEY
from levybook.stages.charges import get_live_charges
from levybook.stages.links import (
    CHARGE_KEY,
    RECEIPT_KEY,
    get_receipt_attempts,
    with_charge_key,
)
from levybook.storage.scratch import materialize


def get_unpaid_receipts(
    attempts: DataFrame, paid: str = "coll_flg <=> 'Y'"
) -> DataFrame:
    """Return receipts with no attempt matching the ``paid`` predicate, and their ``last_attempt``.

    An attempt with no collection time falls back to the receipt's transaction time.
    """
    return (
        attempts.groupBy(*RECEIPT_KEY)
        .agg(
            expr(f"bool_or({paid}) AS collected"),
            expr("max(coalesce(coll_date, tran_time)) AS last_attempt"),
        )
        .where("NOT collected")
        .drop("collected")
    )


def age_uncollected_levy(bank: Bank, as_of: date) -> DataFrame:
    """Count each account's unpaid receipts by ageing bucket on the ``as_of`` date."""
    return (
        get_unpaid_receipts(get_receipt_attempts(bank.log))
        .withColumn("age", datediff(lit(as_of), "tran_date"))
        .groupBy("foracid")
        .agg(
            count("*").alias("open_receipts"),
            expr("count_if(age <= 7) AS days_0_7"),
            expr("count_if(age > 7 AND age <= 30) AS days_8_30"),
            expr("count_if(age > 30) AS days_over_30"),
            F.min("tran_date").alias("oldest_receipt"),
        )
        .withColumn("levy_due", col("open_receipts") * bank.rules.levy)
    )


def find_retry_candidates(bank: Bank) -> DataFrame:
    """Return accounts that have received at least the levy due since their last failed attempt.

    To avoid double charging, an attempt counts as paid if the log flags it as collected or if the
    charge it references is live in the ledger, regardless of the flag.
    """
    live_charges = build_lookup_table(
        with_charge_key(get_live_charges(bank)), CHARGE_KEY, count("*").alias("n")
    )
    attempts = get_receipt_attempts(bank.log).join(live_charges, CHARGE_KEY, "left")
    unpaid_receipts = get_unpaid_receipts(
        attempts, paid="coll_flg <=> 'Y' OR n IS NOT NULL"
    )
    amounts_due = unpaid_receipts.groupBy(col("foracid").alias("account_no")).agg(
        (count("*") * bank.rules.levy).alias("levy_due"),
        F.max("last_attempt").alias("last_attempt"),
    )
    accounts = bank.local_accounts.selectExpr("account_no", "internal_acid AS acid")
    return (
        bank.local_legs.where(CREDIT)
        .select(*LOCAL_LEG_JOIN_KEY, "acid", "tran_amt", "pstd_date")
        .distinct()
        .join(amounts_due.join(accounts, "account_no"), "acid")
        .where("pstd_date > last_attempt")
        .groupBy(amounts_due.columns)
        .agg(
            total("tran_amt").alias("received_since"),
            F.max("pstd_date").alias("last_received"),
        )
        .where("received_since >= levy_due")
    )


def find_branch_gaps(
    bank: Bank, min_expected: int = 10, shortfall_factor: int = 4
) -> DataFrame:
    """Compare logged and expected receipt counts per branch and day.

    The expected count is the day's total scaled by the branch's share of all receipts. ``gap`` is
    true when it is at least ``min_expected`` and more than ``shortfall_factor`` times the actual
    count. Zero receipts is the most severe gap, so every branch gets a row for every day.
    """
    branches = bank.local_accounts.where("length(sol_id) = 4").selectExpr(
        "account_no AS foracid", "sol_id"
    )
    receipts = get_receipt_attempts(bank.log).select(RECEIPT_KEY).distinct()
    per_account = (
        receipts.groupBy("foracid", "tran_date").count().join(branches, "foracid")
    )
    counts = materialize(
        per_account.groupBy("sol_id", "tran_date").agg(F.sum("count").alias("receipts"))
    )
    daily_totals = counts.groupBy("tran_date").agg(F.sum("receipts").alias("of_day"))
    # The collected list has one entry per calendar day, regardless of receipt volume.
    calendar = daily_totals.selectExpr(
        "struct(collect_list(struct(tran_date, of_day)) AS days, sum(of_day) AS overall)"
    )
    branch_date_grid = (
        counts.groupBy("sol_id")
        .agg(F.sum("receipts").cast("decimal(18,0)").alias("of_branch"))
        .withColumn("calendar", calendar.scalar())
        .selectExpr(
            "sol_id",
            "of_branch",
            "CAST(calendar.overall AS DECIMAL(18,0)) AS overall",
            "inline(calendar.days)",
        )
    )
    expected_numerator = col("of_branch") * col("of_day")
    grand_total = col("overall")
    has_shortfall = (
        grand_total * col("receipts") * shortfall_factor < expected_numerator
    )
    is_gap = (expected_numerator >= grand_total * min_expected) & has_shortfall
    return (
        branch_date_grid.join(counts, ["sol_id", "tran_date"], "left")
        .fillna(0, "receipts")
        .select(
            "sol_id",
            "tran_date",
            "receipts",
            (expected_numerator.cast("double") / grand_total).alias("expected"),
            is_gap.alias("gap"),
        )
    )
