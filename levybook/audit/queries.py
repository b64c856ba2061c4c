"""Audit queries that run over all business dates in a directory of source extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from levybook.audit import (
    collection,
    compliance,
    ledger,
    master_data,
    matching,
    parties,
    sampling,
)
from levybook.audit.trail import trace_receipts
from levybook.functions.dates import parse_run_date
from levybook.sources.bank import Bank
from levybook.stages.receipts import materialize_all_links, build_levied_receipts
from levybook.storage.scratch import materialize


def unpaired_levy_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return levy account credits that have no paired debit, with the reason."""
    return matching.find_unpaired_credits(Bank.from_parquet(spark, data_dir))


def unmatched_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return levy charges that have no matching collection in the log, with the reason."""
    return matching.find_unmatched_charges(Bank.from_parquet(spark, data_dir))


def charge_origin_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely originating receipt for each unmatched charge."""
    bank = Bank.from_parquet(spark, data_dir)
    return matching.suggest_origins(bank, matching.find_unmatched_charges(bank))


def orphan_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows flagged as collected that have no matching charge in the ledger."""
    return matching.find_orphan_collections(Bank.from_parquet(spark, data_dir))


def dropped_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charged and logged receipts missing from the detail table, with the reason."""
    bank = Bank.from_parquet(spark, data_dir)
    return matching.explain_dropped_receipts(bank, materialize_all_links(bank))


def levy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile levy per business date across the ledger, detail table and state report."""
    bank = Bank.from_parquet(spark, data_dir)
    detail = build_levied_receipts(bank).select(
        "week_date", "receiving_bank_account_number"
    )
    return ledger.reconcile_levy(bank, materialize(detail))


def state_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down receipt count differences between each date's state report and its detail."""
    bank = Bank.from_parquet(spark, data_dir)
    return ledger.explain_report_gaps(bank, build_levied_receipts(bank))


def late_levy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between a levy credit's business date and its ledger entry."""
    return ledger.profile_late_levy(Bank.from_parquet(spark, data_dir))


def unbalanced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger transactions whose debit and credit totals differ."""
    return ledger.find_unbalanced_transactions(Bank.from_parquet(spark, data_dir))


def double_charged_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts on which the levy was collected more than once, with the refund due."""
    return compliance.find_double_charges(Bank.from_parquet(spark, data_dir))


def missed_levies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts that should have been levied but are missing from the collection log."""
    return compliance.find_missed_levies(Bank.from_parquet(spark, data_dir))


def exempt_receipts_levied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported receipts that are below the levy threshold or are own-account transfers."""
    bank = Bank.from_parquet(spark, data_dir)
    return compliance.find_exempt_receipts(bank, build_levied_receipts(bank))


def outstanding_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's outstanding refund for duplicate charges and exempt receipts."""
    bank = Bank.from_parquet(spark, data_dir)
    return compliance.find_outstanding_refunds(bank, build_levied_receipts(bank))


def uncollected_levy_ageing(
    spark: SparkSession, data_dir: str, run_date: date | str | None = None
) -> DataFrame:
    """Return each account's uncollected levy by age as of ``run_date`` (default: yesterday)."""
    bank = Bank.from_parquet(spark, data_dir)
    return collection.age_uncollected_levy(bank, parse_run_date(run_date))


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose credits since the last attempt cover their uncollected levy."""
    return collection.find_retry_candidates(Bank.from_parquet(spark, data_dir))


def branch_collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged receipts per branch and day, flagging days far below the expected count."""
    return collection.find_branch_gaps(Bank.from_parquet(spark, data_dir))


def ambiguous_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return levied transactions with multiple payers and whether the reported one paid most."""
    bank = Bank.from_parquet(spark, data_dir)
    return parties.find_ambiguous_senders(bank, materialize_all_links(bank))


def bvn_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts per state with a valid or repairable bank verification number (BVN)."""
    bank = Bank.from_parquet(spark, data_dir)
    return parties.measure_bvn_coverage(bank, build_levied_receipts(bank))


def account_master_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return differences between the core account master and the warehouse snapshot."""
    return master_data.compare_account_masters(Bank.from_parquet(spark, data_dir))


def reference_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys, which cause receipts to be dropped from reports."""
    return master_data.find_missing_keys(Bank.from_parquet(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of 25 levied receipts per run date and category."""
    return sampling.draw_stratified_sample(
        build_levied_receipts(Bank.from_parquet(spark, data_dir)), seed
    )


def receipt_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reported receipt back to its charges, levy accounts and log entries."""
    return trace_receipts(Bank.from_parquet(spark, data_dir))
