"""Legs, senders and sources of the original transactions referenced by links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from levybook.functions.accounts import matches_account_patterns
from levybook.functions.money import DEBIT
from levybook.operators.joins import build_lookup_table, filter_by_keys
from levybook.rules import AccountPatterns
from levybook.sources.bank import Bank
from levybook.sources.schemas import (
    LOCAL_LEG_KEY,
    LOCAL_TRANSACTION_KEY,
    LOCAL_TRANSACTION_JOIN_KEY,
    TRANSACTION_JOIN_KEY,
    SOURCE_SCHEMAS,
)
from levybook.stages.customers import get_accounts_with_bvns


def find_transactions_debiting(bank: Bank, patterns: AccountPatterns) -> DataFrame:
    """Return the keys of transactions with a live debit on an account matching the patterns."""
    debits = filter_by_keys(
        bank.live_legs.where(DEBIT), bank.accounts_fitting(patterns), "acid"
    )
    return build_lookup_table(debits, TRANSACTION_JOIN_KEY)


def get_debited_accounts(bank: Bank, once: bool = True) -> DataFrame:
    """Return the transaction key and ``acid`` of each local debit leg, deduplicated if ``once``."""
    debits = bank.local_legs.where(DEBIT).select(*LOCAL_TRANSACTION_JOIN_KEY, "acid")
    return debits.distinct() if once else debits


def get_linked_transactions(links: DataFrame) -> DataFrame:
    """Return the distinct (``run_date``, ``tran_date``, ``tran_id``) combinations in ``links``."""
    return links.selectExpr("run_date", *LOCAL_TRANSACTION_KEY).distinct()


def expand_legs(bank: Bank, links: DataFrame, *ledger_columns: str) -> DataFrame:
    """Return each live leg of the linked transactions, once per run date and local account.

    If given, ``ledger_columns`` limits the ledger projection to those, the leg key and ``acid``.
    The join co-locates duplicate legs, so deduplicating afterwards needs no extra shuffle.
    """
    selected_columns = (
        [*LOCAL_LEG_KEY, "acid", *ledger_columns]
        if ledger_columns
        else SOURCE_SCHEMAS["htd"].names
    )
    accounts = bank.local_accounts.selectExpr(
        "internal_acid AS acid", "account_no AS foracid", "customer_id AS cif_id"
    )
    return (
        bank.local_legs.selectExpr(*selected_columns)
        .join(get_linked_transactions(links), LOCAL_TRANSACTION_JOIN_KEY)
        .distinct()
        .join(accounts, "acid")
        .selectExpr("run_date", *selected_columns, "foracid", "cif_id")
    )


def select_senders(bank: Bank, links: DataFrame) -> DataFrame:
    """Select one sender per linked transaction that debits a local account.

    The sender is the debited account with the maximum ``account_no``, along with its
    ``customer_id``, ``account_name``, ``sol_id`` and ``strict_bvn``. ``interbank`` is true if any
    debited account is a clearing account. Neither depends on the run date, so one aggregation
    covers all dates.
    """
    sender_aggs = [
        expr("max(account_no) AS account_no"),
        expr("max_by(customer_id, account_no) AS customer_id"),
        expr("max_by(account_name, account_no) AS account_name"),
        expr("max_by(sol_id, account_no) AS sol_id"),
        expr("max_by(strict_bvn, account_no) AS strict_bvn"),
        expr("bool_or(interbank) AS interbank"),
    ]
    is_clearing_account = matches_account_patterns(
        "account_no", bank.rules.interbank_accounts
    )
    accounts = get_accounts_with_bvns(bank).withColumns(
        {"acid": col("internal_acid"), "interbank": is_clearing_account}
    )
    debits = get_debited_accounts(bank, once=False).join(
        links, LOCAL_TRANSACTION_JOIN_KEY, "left_semi"
    )
    debited_accounts = debits.join(
        build_lookup_table(accounts, ["acid"], *sender_aggs), "acid"
    )
    return debited_accounts.groupBy(*LOCAL_TRANSACTION_JOIN_KEY).agg(*sender_aggs)


def _get_senders_by_run_date(bank: Bank, links: DataFrame) -> DataFrame:
    senders = get_linked_transactions(links).join(
        select_senders(bank, links), LOCAL_TRANSACTION_JOIN_KEY
    )
    return senders.withColumn("bank_id", lit(bank.rules.country))


def profile_senders(bank: Bank, links: DataFrame) -> DataFrame:
    """Return the sender of each linked transaction, with customer ID, account name and BVN."""
    return _get_senders_by_run_date(bank, links).selectExpr(
        "run_date",
        "bank_id",
        *LOCAL_TRANSACTION_KEY,
        "account_no AS foracid",
        "customer_id",
        "account_name",
        "strict_bvn AS bvn",
    )


def classify_sources(bank: Bank, links: DataFrame) -> DataFrame:
    """Classify each linked transaction as 'INTERBANK' (from another bank) or 'OTHERS'."""
    return _get_senders_by_run_date(bank, links).selectExpr(
        "run_date",
        "bank_id",
        *LOCAL_TRANSACTION_KEY,
        "if(interbank, 'INTERBANK', 'OTHERS') AS source",
    )
