"""Unmatched records at each step from levy credit to charge, collection and reported receipt."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from levybook.functions.money import CREDIT, DEBIT, total
from levybook.operators.joins import build_lookup_table, semi_join
from levybook.operators.running import as_of_join
from levybook.sources.bank import Bank
from levybook.sources.schemas import (
    LEG_KEY,
    LOCAL_LEG_KEY,
    LOCAL_LEG_JOIN_KEY,
    LOCAL_TRANSACTION_JOIN_KEY,
    TRANSACTION_JOIN_KEY,
)
from levybook.stages.charges import (
    CHARGE_LEG_COLUMNS,
    convert_debits_to_charges,
    get_charged_debits,
    get_levy_credits,
    mark_paired,
)
from levybook.stages.legs import select_senders
from levybook.stages.liability import get_credits_at_least
from levybook.stages.links import (
    CHARGE_KEY,
    CHARGE_KEY_NOT_NULL,
    RECEIPT_KEY_NOT_NULL,
    RECEIPT_KEY,
    normalize_log_dates,
    with_charge_key,
)
from levybook.storage.scratch import materialize


def find_unpaired_credits(bank: Bank) -> DataFrame:
    """Return distinct posted levy credits that have no paired debit and so are never reported.

    ``reason`` is 'LUMP_SUM' if the transaction's posted debits sum to the credit but none equals
    it, 'NO_DEBIT' if there are no posted debits, and 'MISMATCH' otherwise.
    """
    credits = get_levy_credits(bank).select(*LEG_KEY, "acid", "tran_amt").distinct()
    posted_debits = bank.posted_legs.where(DEBIT).select(credits.columns).distinct()
    debits = materialize(semi_join(posted_debits, credits, LOCAL_TRANSACTION_JOIN_KEY))
    known_account_debits = debits.join(bank.core_accounts, "acid", "left_semi")
    debit_totals = build_lookup_table(
        debits,
        TRANSACTION_JOIN_KEY,
        count("*").alias("debits"),
        total("tran_amt").alias("debited"),
    )
    reason = (
        when(expr("debits IS NULL"), "NO_DEBIT")
        .when(expr("debits > 1 AND debited = tran_amt"), "LUMP_SUM")
        .otherwise("MISMATCH")
    )
    return (
        mark_paired(credits, known_account_debits)
        .where("paired IS NOT TRUE")
        .join(debit_totals, TRANSACTION_JOIN_KEY, "left")
        .select(*credits.columns, reason.alias("reason"))
    )


def find_unmatched_charges(bank: Bank) -> DataFrame:
    """Return distinct charges with no matching collection.

    ``reason`` describes the closest partial match: logged on the same day but not flagged as
    collected ('NOT_FLAGGED'), logged only on other days ('OTHER_DAY'), or never logged ('NO_LOG').
    """
    charges = get_charged_debits(bank)
    log = normalize_log_dates(
        bank.log.where("foracid IS NOT NULL AND chrg_tran_id IS NOT NULL")
    )
    same_day_lookup = build_lookup_table(
        log, CHARGE_KEY, expr("bool_or(coll_flg <=> 'Y') AS collected")
    )
    any_day_lookup = build_lookup_table(
        same_day_lookup, ["foracid", "chrg_tran_id"], count("*").alias("days")
    )
    reason = (
        when(col("collected").isNotNull(), "NOT_FLAGGED")
        .when(col("days").isNotNull(), "OTHER_DAY")
        .otherwise("NO_LOG")
    )
    return (
        with_charge_key(charges)
        .join(same_day_lookup, CHARGE_KEY, "left")
        .where("collected IS NOT TRUE")
        .join(any_day_lookup, ["foracid", "chrg_tran_id"], "left")
        .select(*charges.columns, reason.alias("reason"))
        .distinct()
    )


def suggest_origins(
    bank: Bank, unmatched: DataFrame, lookback: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Join each unmatched charge to the account's latest leviable receipt within ``lookback``.

    There are few unmatched charges, so they are materialized first and used to filter the ledger
    to their accounts.
    """
    charges = materialize(unmatched.drop("dr_account", "dr_tran_amt", "reason"))
    origin_columns = [*LOCAL_LEG_KEY, "tran_amt", "pstd_date"]
    receipts = get_credits_at_least(bank, bank.rules.threshold).selectExpr(
        "acid AS dr_acid", *(f"{name} AS origin_{name}" for name in origin_columns)
    )
    candidates = semi_join(receipts, charges, ["dr_acid"])
    joined = as_of_join(
        charges, candidates, ["dr_acid"], "dr_pstd_date", "origin_pstd_date", lookback
    )
    return joined.selectExpr(
        *charges.columns, *(f"origin_{name}" for name in origin_columns)
    )


def find_orphan_collections(bank: Bank) -> DataFrame:
    """Return distinct collections with no matching charge, each with a ``reason``.

    The row may have an incomplete charge key ('INCOMPLETE'), reference a debit with no paired levy
    credit ('UNPAIRED'), or reference a debit that is missing from the ledger ('NO_CHARGE').
    """
    legs = bank.ledger.where(DEBIT).select(*CHARGE_LEG_COLUMNS, "pstd_flg").distinct()
    debits = mark_paired(legs, get_levy_credits(bank))
    charge_lookup = build_lookup_table(
        with_charge_key(convert_debits_to_charges(bank, debits, "paired", "pstd_flg")),
        CHARGE_KEY,
        expr("bool_or((paired AND pstd_flg = 'Y') IS TRUE) AS paired"),
    )
    reason = (
        when(~expr(CHARGE_KEY_NOT_NULL), "INCOMPLETE")
        .when(col("paired").isNotNull(), "UNPAIRED")
        .otherwise("NO_CHARGE")
    )
    return (
        normalize_log_dates(bank.collections.distinct())
        .join(charge_lookup, CHARGE_KEY, "left")
        .where("paired IS NOT TRUE")
        .select(
            "foracid",
            "tran_id",
            col("tran_time").alias("tran_date"),
            "part_tran_srl_num",
            "coll_date",
            "chrg_tran_id",
            reason.alias("reason"),
        )
    )


def explain_dropped_receipts(bank: Bank, links: DataFrame) -> DataFrame:
    """Return links that produce no detail row, with the first failed check as ``reason``."""
    rules = bank.rules
    links = links.where(RECEIPT_KEY_NOT_NULL)
    legs = bank.ledger.where(col("bank_id") == rules.country).selectExpr(
        *LOCAL_LEG_KEY,
        "acid",
        "(pstd_flg = 'Y' AND del_flg != 'Y') IS TRUE AS live",
        f"{CREDIT} AS credit",
    )
    accounts = bank.local_accounts.select(
        col("account_no").alias("foracid"),
        "internal_acid",
        col("account_type").isin(list(rules.account_type_codes)).alias("levied_type"),
    )
    senders = select_senders(bank, links).selectExpr(
        *LOCAL_TRANSACTION_JOIN_KEY, "true AS has_sender"
    )
    reason = (
        when(expr("acid IS NULL"), "NO_LEG")
        .when(expr("NOT live"), "NOT_LIVE")
        .when(expr("NOT credit"), "NOT_CREDIT")
        .when(expr("internal_acid IS DISTINCT FROM acid"), "NO_ACCOUNT")
        .when(expr("levied_type IS NOT TRUE"), "ACCOUNT_TYPE")
        .when(expr("has_sender IS NULL"), "NO_SENDER")
    )
    return (
        links.join(legs, LOCAL_LEG_JOIN_KEY, "left")
        .distinct()
        .join(accounts, "foracid", "left")
        .join(senders, LOCAL_TRANSACTION_JOIN_KEY, "left")
        .select("run_date", *RECEIPT_KEY, reason.alias("reason"))
        .where("reason IS NOT NULL")
    )
