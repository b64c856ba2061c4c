"""Compliance checks for duplicate, incorrect and missed levy charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, when

from levybook.functions.money import CREDIT, TOTAL, sum_or_zero
from levybook.operators.joins import build_lookup_table, union_by_name, semi_join
from levybook.sources.bank import Bank
from levybook.sources.schemas import (
    LEG_JOIN_KEY,
    LOCAL_LEG_JOIN_KEY,
    TRANSACTION_JOIN_KEY,
)
from levybook.stages.charges import get_live_charges
from levybook.stages.legs import find_transactions_debiting
from levybook.stages.liability import get_credits_at_least, filter_liable_receipts
from levybook.stages.links import (
    CHARGE_KEY,
    RECEIPT_KEY,
    normalize_log_dates,
    get_receipt_attempts,
    with_charge_key,
)
from levybook.stages.receipts import DETAIL_KEY


def find_double_charges(bank: Bank) -> DataFrame:
    """Return receipts charged more than once, with the refund due.

    Log rows with the same charge id and collection day count as one charge.
    """
    collected = get_receipt_attempts(bank.collections).dropna(
        subset=["chrg_tran_id", "coll_date"]
    )
    return (
        collected.groupBy(*RECEIPT_KEY)
        .agg(
            count_distinct("chrg_tran_id", "coll_day").alias("charges"),
            F.min("coll_date").alias("first_collected"),
            F.max("coll_date").alias("last_collected"),
        )
        .where("charges > 1")
        .withColumn("refund_due", (col("charges") - 1) * bank.rules.levy)
    )


def find_missed_levies(bank: Bank) -> DataFrame:
    """Return receipts that are liable to the levy but missing from the collection log."""
    logged = build_lookup_table(normalize_log_dates(bank.log), LOCAL_LEG_JOIN_KEY)
    unlogged = get_credits_at_least(bank, bank.rules.threshold).join(
        logged, LOCAL_LEG_JOIN_KEY, "left_anti"
    )
    return filter_liable_receipts(bank, unlogged)


def find_exempt_receipts(bank: Bank, receipts: DataFrame) -> DataFrame:
    """Return levied receipts that are below the threshold or are own-account transfers."""
    customer = col("receiver_customer")
    is_own_transfer = (customer == col("sender_customer")) & (
        customer != bank.rules.house_customer
    )
    is_below_threshold = col("amount") < bank.rules.threshold
    reason = when(is_below_threshold, "BELOW_THRESHOLD").when(
        is_own_transfer, "OWN_TRANSFER"
    )
    return receipts.select(
        *DETAIL_KEY, "amount", customer.alias("customer_id"), reason.alias("reason")
    ).where("reason IS NOT NULL")


def find_outstanding_refunds(bank: Bank, receipts: DataFrame) -> DataFrame:
    """Reconcile incorrectly charged levy against refunds paid, per account.

    Only collections whose charge is live in the ledger count. All charges on an exempt receipt are
    incorrect, as are all but one on any other receipt. A refund is a credit to a customer in a
    transaction that debits a levy account. Any amount refunded beyond the exempt and duplicate
    charges is reported as ``excess_refund``.
    """
    logged_charges = get_receipt_attempts(bank.collections).select(
        *dict.fromkeys([*RECEIPT_KEY, *CHARGE_KEY])
    )
    live_charges = semi_join(
        logged_charges.distinct(), with_charge_key(get_live_charges(bank)), CHARGE_KEY
    )
    exempt_receipts = find_exempt_receipts(bank, receipts).selectExpr(
        "receiving_bank_account_number AS foracid",
        "date_of_transaction AS tran_date",
        "tran_id",
        "part_tran_srl_num",
        "reason",
    )
    per_receipt = (
        union_by_name(live_charges, exempt_receipts)
        .groupBy(*RECEIPT_KEY)
        .agg(
            expr("count(chrg_tran_id) - 1 AS repeats"),
            expr("count(reason) > 0 AS exempt"),
        )
    )
    refund_transactions = find_transactions_debiting(bank, bank.rules.levy_accounts)
    refunds = (
        bank.local_legs.where(CREDIT)
        .select(*LEG_JOIN_KEY, "acid", "tran_amt")
        .distinct()
        .join(refund_transactions, TRANSACTION_JOIN_KEY, "left_semi")
        .join(bank.customer_accounts, "acid")
        .select("foracid", "tran_amt")
    )
    refundable_count = col("repeat_charges") + col("exempt_receipts")
    return (
        union_by_name(
            per_receipt.where("repeats > 0 OR (exempt AND repeats = 0)"), refunds
        )
        .groupBy("foracid")
        .agg(
            expr("coalesce(sum(repeats), 0) AS repeat_charges"),
            count_if("exempt").alias("exempt_receipts"),
            sum_or_zero("tran_amt").alias("refunded"),
        )
        .withColumn("refund_due", (refundable_count * bank.rules.levy).cast(TOTAL))
        .withColumn(
            "outstanding", expr("greatest(refund_due - refunded, 0)").cast(TOTAL)
        )
        .withColumn(
            "excess_refund", expr("greatest(refunded - refund_due, 0)").cast(TOTAL)
        )
    )
