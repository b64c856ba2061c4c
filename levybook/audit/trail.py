"""Audit trail linking each reported receipt to its charges, levy accounts and log entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    sort_array,
)

from levybook.operators.joins import build_lookup_table
from levybook.sources.bank import Bank
from levybook.stages.charges import get_charged_debits, get_levy_credits
from levybook.stages.links import (
    CHARGE_KEY,
    RECEIPT_KEY,
    get_receipt_attempts,
    with_charge_key,
)
from levybook.stages.receipts import build_receipts
from levybook.storage.scratch import materialize

REPORT_COLUMN_MAPPING = {
    "run_date": "week_date",
    "foracid": "receiving_bank_account_number",
    "tran_date": "date_of_transaction",
    "tran_id": "tran_id",
    "part_tran_srl_num": "part_tran_srl_num",
}


def summarize_charges(bank: Bank) -> DataFrame:
    """Return the debit legs, paired levy accounts and charge time per run date and `CHARGE_KEY`.

    Each batch's credits are pre-aggregated to one row per levy account to avoid a many-to-many
    join between debit and credit legs.
    """
    batch_key = ["run_date", "dr_tran_id", "dr_tran_amt"]
    credits = get_levy_credits(bank).withColumnsRenamed(
        {"tran_date": "run_date", "tran_id": "dr_tran_id", "tran_amt": "dr_tran_amt"}
    )
    credited_accounts = build_lookup_table(
        credits,
        [*batch_key, "acid"],
        expr("min(part_tran_srl_num) AS first_credit"),
        expr("max(part_tran_srl_num) AS last_credit"),
    ).join(bank.levy_accounts.selectExpr("acid", "foracid AS levy_account"), "acid")
    paired_debits = (
        with_charge_key(get_charged_debits(bank))
        .join(credited_accounts, batch_key)
        .where(
            "dr_part_tran_srl_num != first_credit OR dr_part_tran_srl_num != last_credit"
        )
    )
    return build_lookup_table(
        paired_debits,
        ["run_date", *CHARGE_KEY],
        sort_array(collect_set("dr_part_tran_srl_num")).alias("debit_legs"),
        sort_array(collect_set("levy_account")).alias("levy_accounts"),
        F.min("dr_pstd_date").alias("charged_at"),
    )


def trace_receipts(bank: Bank) -> DataFrame:
    """Return one row per reported receipt and charge that caused it to be reported.

    ``logged_at`` is the time of the earliest collection linking the two, and ``failed_attempts``
    counts the receipt's distinct log rows that are not flagged as collected. Duplicate input rows
    do not affect the result.
    """
    logged_collections = build_lookup_table(
        get_receipt_attempts(bank.collections),
        list(dict.fromkeys([*CHARGE_KEY, *RECEIPT_KEY])),
        F.min("coll_date").alias("logged_at"),
    )
    # A charge with legs posted on multiple days has one row per day until this aggregation.
    receipt_charges = materialize(
        summarize_charges(bank)
        .join(logged_collections, CHARGE_KEY)
        .groupBy("run_date", *RECEIPT_KEY, "chrg_tran_id")
        .agg(
            *(
                sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
                for name in ("debit_legs", "levy_accounts")
            ),
            *(F.min(name).alias(name) for name in ("charged_at", "logged_at")),
        )
    )
    failures = (
        get_receipt_attempts(bank.log).where("coll_flg IS DISTINCT FROM 'Y'").distinct()
    )
    failure_counts = build_lookup_table(
        failures, RECEIPT_KEY, count("*").alias("failed_attempts")
    )
    reported = build_receipts(
        bank, receipt_charges.select(*REPORT_COLUMN_MAPPING).distinct()
    )
    join_key = list(REPORT_COLUMN_MAPPING.values())
    return (
        receipt_charges.join(failure_counts, RECEIPT_KEY, "left")
        .withColumnsRenamed(REPORT_COLUMN_MAPPING)
        .join(reported.select(*join_key, "amount"), join_key)
        .selectExpr(
            *join_key,
            "chrg_tran_id AS charge_tran_id",
            "amount",
            "debit_legs",
            "levy_accounts",
            "charged_at",
            "logged_at",
            "coalesce(failed_attempts, 0) AS failed_attempts",
        )
    )
