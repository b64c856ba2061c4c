"""Identify credits that are subject to the levy, whether or not it was charged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from levybook.functions.money import CREDIT
from levybook.operators.joins import build_lookup_table
from levybook.sources.bank import Bank
from levybook.sources.schemas import LOCAL_LEG_KEY, LOCAL_TRANSACTION_JOIN_KEY
from levybook.stages.legs import get_debited_accounts


def get_credits_at_least(bank: Bank, threshold: int) -> DataFrame:
    """Return the distinct live local credit legs with an amount of at least ``threshold``."""
    credits = bank.local_legs.where(CREDIT).where(col("tran_amt") >= threshold)
    return credits.select(*LOCAL_LEG_KEY, "acid", "tran_amt", "pstd_date").distinct()


def filter_liable_receipts(bank: Bank, credits: DataFrame) -> DataFrame:
    """Return the credits on levied accounts, excluding transfers from the same customer.

    The merchant account is exempt because merchants settle in bulk. If a leg maps to several
    account numbers, the minimum is used.
    """
    rules = bank.rules
    accounts = bank.local_accounts.withColumnRenamed("internal_acid", "acid")
    levied_accounts = accounts.where(
        col("account_type").isin(list(rules.account_type_codes))
        & (col("account_no") != rules.merchant_account)
    )
    receivers = build_lookup_table(
        levied_accounts,
        ["acid"],
        F.min("account_no").alias("account_no"),
        min_by("customer_id", "account_no").alias("customer_id"),
    )
    payer_join_key = [*LOCAL_TRANSACTION_JOIN_KEY, "customer_id"]
    owners = accounts.select("acid", "customer_id").distinct()
    payers = build_lookup_table(
        get_debited_accounts(bank).join(owners, "acid"), payer_join_key
    )
    return (
        credits.join(receivers, "acid")
        .join(payers, payer_join_key, "left_anti")
        .selectExpr(*LOCAL_LEG_KEY, "account_no", "customer_id", "tran_amt AS amount")
    )
