"""Levy charges: a credit to a levy account paired with an equal debit in the same transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from levybook.functions.money import AMOUNT, CREDIT, DEBIT
from levybook.operators.joins import (
    SaltedSide,
    collect_distinct_values,
    build_lookup_table,
    filter_by_keys,
    semi_join,
)
from levybook.sources.bank import LIVE_LEG_PREDICATE, Bank
from levybook.sources.schemas import DATE, LOCAL_TIME, LONG, TEXT, columns

# Legs that share this key belong to the same charge or batch of charges.
BATCH_KEY = ["tran_id", "tran_date", "tran_amt"]

# The leg columns needed to build a charge.
CHARGE_LEG_COLUMNS = [*BATCH_KEY, "part_tran_srl_num", "acid", "pstd_date"]

CREDITS_PER_SALT_BUCKET = 256

AMOUNT_BUCKETS = 4096

PAIRS_SCHEMA = columns(
    cr_tran_id=TEXT,
    cr_part_tran_srl_num=LONG,
    cr_tran_date=DATE,
    cr_value_date=DATE,
    cr_pstd_date=LOCAL_TIME,
    cr_rcre_time=LOCAL_TIME,
    cr_tran_amt=AMOUNT,
    cr_acid=TEXT,
    cr_account=TEXT,
    cr_account_name=TEXT,
    cr_tran_particular=TEXT,
    dr_tran_id=TEXT,
    dr_part_tran_srl_num=LONG,
    dr_tran_date=DATE,
    dr_value_date=DATE,
    dr_pstd_date=LOCAL_TIME,
    dr_rcre_time=LOCAL_TIME,
    dr_tran_amt=AMOUNT,
    dr_acid=TEXT,
    account_type=TEXT,
    dr_customer_id=TEXT,
    dr_account=TEXT,
    dr_account_name=TEXT,
    dr_tran_particular=TEXT,
)

_PER_LEG_COLUMNS = (
    "part_tran_srl_num",
    "value_date",
    "pstd_date",
    "rcre_time",
    "acid",
    "tran_particular",
)


def get_levy_credits(bank: Bank) -> DataFrame:
    """Return the posted credit legs on levy accounts."""
    return filter_by_keys(bank.posted_legs.where(CREDIT), bank.levy_accounts, "acid")


def pair_legs(
    credits: DataFrame,
    debits: DataFrame,
    rows_per_bucket: int = CREDITS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join credits and debits on `BATCH_KEY` where their leg numbers differ.

    A batch of k credits and k debits yields k * k pairs, so large batches are salted across tasks.
    """
    salted_credits = SaltedSide(
        credits, BATCH_KEY, ["cr_part_tran_srl_num"], rows_per_bucket
    )
    return salted_credits.join(debits).where(
        "cr_part_tran_srl_num != dr_part_tran_srl_num"
    )


def pair_charges(bank: Bank) -> DataFrame:
    """Return one row per levy credit and matching debit, with leg and account details for both.

    Duplicate ledger rows fan out the join, so both sides are joined to their accounts before
    pairing. Jobs that only need the debit side use `get_charged_debits`.
    """

    def prefix_leg_columns(legs: DataFrame, prefix: str) -> DataFrame:
        prefixed_columns = (f"{name} AS {prefix}_{name}" for name in _PER_LEG_COLUMNS)
        return legs.selectExpr(*BATCH_KEY, *prefixed_columns)

    credit_accounts = bank.levy_accounts.selectExpr(
        "acid AS cr_acid", "foracid AS cr_account", "acct_name AS cr_account_name"
    )
    debit_accounts = bank.core_accounts.selectExpr(
        "acid AS dr_acid",
        "foracid AS dr_account",
        "acct_name AS dr_account_name",
        "schm_type AS account_type",
        "cif_id AS dr_customer_id",
    )
    credits = prefix_leg_columns(get_levy_credits(bank), "cr")
    debits = semi_join(
        prefix_leg_columns(bank.posted_legs.where(DEBIT), "dr"), credits, BATCH_KEY
    )
    pairs = pair_legs(
        credits.join(credit_accounts, "cr_acid"), debits.join(debit_accounts, "dr_acid")
    )
    key_aliases = (
        f"{name} AS {prefix}_{name}" for prefix in ("cr", "dr") for name in BATCH_KEY
    )
    return pairs.selectExpr("*", *key_aliases).selectExpr(*PAIRS_SCHEMA.names)


def mark_paired(legs: DataFrame, opposite_legs: DataFrame) -> DataFrame:
    """Add a ``paired`` flag for legs with a match in ``opposite_legs``, without building the pairs.

    A match exists if the minimum or maximum opposite leg number differs from the leg's own, so
    each batch is aggregated to one row before the join. A null flag means false.
    """
    batch_bounds = build_lookup_table(
        opposite_legs,
        BATCH_KEY,
        expr("min(part_tran_srl_num) AS first_opposite"),
        expr("max(part_tran_srl_num) AS last_opposite"),
    )
    return legs.join(batch_bounds, BATCH_KEY, "left").selectExpr(
        "* EXCEPT (first_opposite, last_opposite)",
        "part_tran_srl_num != first_opposite OR part_tran_srl_num != last_opposite AS paired",
    )


def convert_debits_to_charges(
    bank: Bank, debits: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the debit legs on known accounts, using the column names of the charge pairs."""
    return debits.join(bank.core_accounts, "acid").selectExpr(
        "tran_date AS run_date",
        "tran_id AS dr_tran_id",
        "part_tran_srl_num AS dr_part_tran_srl_num",
        "acid AS dr_acid",
        "foracid AS dr_account",
        "pstd_date AS dr_pstd_date",
        "tran_amt AS dr_tran_amt",
        *extra_columns,
    )


def find_matching_charges(
    bank: Bank, debits: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return the debits that have a matching credit, formatted by `convert_debits_to_charges`."""
    return convert_debits_to_charges(bank, mark_paired(debits, credits).where("paired"))


def get_charged_debits(bank: Bank, once: bool = True) -> DataFrame:
    """Return the debits of `pair_charges` with their ``run_date``, in time linear in ledger size.

    Debits are deduplicated by default; ``once=False`` keeps ledger duplicates and saves a shuffle.
    Levy amounts have low cardinality, so a filter on the amount's hash bucket drops most other
    debits at the scan. The filter never drops a charge, regardless of cardinality.
    """
    credits = get_levy_credits(bank)
    bucket = pmod(F.hash("tran_amt"), lit(AMOUNT_BUCKETS))
    is_candidate = bucket.isin(collect_distinct_values(credits, bucket))
    debits = (
        bank.posted_legs.where(DEBIT).where(is_candidate).select(CHARGE_LEG_COLUMNS)
    )
    return find_matching_charges(bank, debits.distinct() if once else debits, credits)


def get_live_charges(bank: Bank) -> DataFrame:
    """Return the `get_charged_debits` rows where neither the debit nor its credit was deleted."""
    return get_charged_debits(
        bank.replacing(htd=bank.raw("htd").where(LIVE_LEG_PREDICATE))
    )
