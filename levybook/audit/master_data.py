"""Consistency and referential integrity checks for account, customer and branch master data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    equal_null,
    isnotnull,
    lit,
    when,
)

from levybook.operators.joins import union_by_name
from levybook.sources.bank import Bank

# Attributes present in both account tables, as (label, core column, warehouse column).
COMPARED_ATTRIBUTES = (
    ("number", "foracid", "account_no"),
    ("name", "acct_name", "account_name"),
    ("type", "schm_type", "account_type"),
    ("customer", "cif_id", "customer_id"),
)


def compare_account_masters(bank: Bank) -> DataFrame:
    """Return accounts that differ between the core system and the warehouse, or exist in only one.

    Spark cannot split a skewed key, such as a null ``internal_acid``, in a full outer join, so each
    direction uses a separate join.
    """
    core = bank.core_accounts
    warehouse = bank.table("accounts_dly", col("le_book") == bank.rules.book)
    join_condition = col("acid") == col("internal_acid")
    diff_labels = (
        when(~equal_null(left, right), label)
        for label, left, right in COMPARED_ATTRIBUTES
    )
    warehouse_mismatches = (
        warehouse.join(core, join_condition, "left")
        .withColumn(
            "differences", when(isnotnull("acid"), concat_ws(",", *diff_labels))
        )
        .where("differences IS DISTINCT FROM ''")
        .selectExpr(
            "if(acid IS NULL, 'ONLY_WAREHOUSE', 'DIFFERS') AS status",
            "acid",
            "foracid",
            "country",
            "account_no",
            "internal_acid",
            "differences",
        )
    )
    warehouse_keys = warehouse.select("internal_acid").distinct()
    core_only = core.join(warehouse_keys, join_condition, "left_anti").selectExpr(
        "'ONLY_CORE' AS status", "acid", "foracid"
    )
    return union_by_name(warehouse_mismatches, core_only)


def find_missing_keys(bank: Bank) -> DataFrame:
    """Return foreign keys missing from their referenced table, with a row count for each."""
    local_ledger = bank.ledger.where(col("bank_id") == bank.rules.country)
    accounts = bank.local_accounts
    records = bank.customer_records
    relations = {
        "leg_core": (bank.ledger.select("acid"), bank.core_accounts.select("acid")),
        "leg_warehouse": (
            local_ledger.select("acid"),
            accounts.select("internal_acid"),
        ),
        "log_account": (bank.log.select("foracid"), accounts.select("account_no")),
        "account_crm": (accounts.select("customer_id"), records.select("customer_id")),
        "account_branch": (accounts.select("sol_id"), bank.branches.select("sol_id")),
    }
    tagged_keys = (
        keys.toDF("missing_key").select(
            lit(relation).alias("relation"),
            "missing_key",
            lit(is_parent).alias("defines"),
        )
        for relation, (child_keys, parent_keys) in relations.items()
        for keys, is_parent in ((child_keys, False), (parent_keys, True))
    )
    return (
        reduce(DataFrame.union, tagged_keys)
        .where("missing_key IS NOT NULL")
        .groupBy("relation", "missing_key")
        .agg(count("*").alias("row_count"), bool_or("defines").alias("defined"))
        .where("NOT defined")
        .drop("defined")
    )
