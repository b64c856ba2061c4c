"""Batch load jobs that run on a directory of source extracts.

Each job writes under ``output_dir``, or to a new path in the cluster's shared scratch directory if
it is omitted, and returns the stored data. A ``run_date`` of None means yesterday.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from levybook.functions.dates import ONE_DAY, parse_run_date
from levybook.plans.account_table import AccountTable
from levybook.plans.daily import run_day
from levybook.plans.export import export_pseudonymised
from levybook.plans.loads import BatchLoader
from levybook.plans.warehouse import Warehouse
from levybook.sources.bank import Bank
from levybook.stages.receipts import build_levied_receipts
from levybook.stages.summaries import STATE_REPORT_SCHEMA
from levybook.storage.csv_reports import read_reports
from levybook.storage.scratch import generate_scratch_path

RunDate = date | str | None


def _open_bank_and_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Bank, Warehouse]:
    root = output_dir or generate_scratch_path(spark, "warehouse")
    return Bank.from_parquet(spark, data_dir), Warehouse(spark, root)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: RunDate = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Produce all six outputs for one business date and return their control totals."""
    bank, warehouse = _open_bank_and_warehouse(spark, data_dir, output_dir)
    business_date = parse_run_date(run_date)
    run_day(bank, warehouse, business_date)
    return warehouse.control_totals([business_date])


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    run_date: RunDate = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate recovery: stop a daily run halfway, resume it, then rerun the previous date."""
    bank, warehouse = _open_bank_and_warehouse(spark, data_dir, output_dir)
    business_date = parse_run_date(run_date)
    previous_date = business_date - ONE_DAY
    run_day(bank, warehouse, previous_date)
    run_day(bank, warehouse, business_date, stop_after="detail")
    run_day(bank, warehouse, business_date)
    run_day(bank, warehouse, previous_date)
    return warehouse.control_totals([previous_date, business_date])


def charge_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage every levy credit paired with the debit legs of its charge."""
    loader = BatchLoader(*_open_bank_and_warehouse(spark, data_dir, output_dir))
    loader.stage_pairs()
    return loader.warehouse.pairs.read()


def origin_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the charge pairs, then the links from each charge to its originating receipt."""
    loader = BatchLoader(*_open_bank_and_warehouse(spark, data_dir, output_dir))
    loader.stage_pairs()
    loader.stage_links()
    return loader.warehouse.links.read()


def daily_detail_load(
    spark: SparkSession,
    data_dir: str,
    run_date: RunDate = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one business date's levied receipts into the detail table."""
    loader = BatchLoader(
        *_open_bank_and_warehouse(spark, data_dir, output_dir),
        [parse_run_date(run_date)],
    )
    loader.load_detail(loader.receipts_from_sources())
    return loader.warehouse.detail.read(loader.run_dates)


def daily_state_report(
    spark: SparkSession,
    data_dir: str,
    run_date: RunDate = None,
    output_dir: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Load one business date's detail rows and export its state report as a CSV file."""
    business_date = parse_run_date(run_date)
    loader = BatchLoader(
        *_open_bank_and_warehouse(spark, data_dir, output_dir), [business_date]
    )
    loader.load_detail(loader.receipts_from_sources())
    return read_reports(
        spark,
        [loader.export_state_report(business_date, report_path)],
        STATE_REPORT_SCHEMA,
    )


def daily_summary_by_date(
    spark: SparkSession,
    data_dir: str,
    run_date: RunDate = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one business date's receipt and levy totals by category and original date."""
    loader = BatchLoader(
        *_open_bank_and_warehouse(spark, data_dir, output_dir),
        [parse_run_date(run_date)],
    )
    loader.load_summary_by_date(loader.receipts_from_sources())
    return loader.warehouse.summary_by_date.read(loader.run_dates)


def daily_summary_total(
    spark: SparkSession,
    data_dir: str,
    run_date: RunDate = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one business date's totals by category, including merchant bulk settlements."""
    loader = BatchLoader(
        *_open_bank_and_warehouse(spark, data_dir, output_dir),
        [parse_run_date(run_date)],
    )
    loader.load_summary_total(loader.receipts_from_sources())
    return loader.warehouse.summary_total.read(loader.run_dates)


def backfill_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the detail table for every business date."""
    loader = BatchLoader(*_open_bank_and_warehouse(spark, data_dir, output_dir))
    loader.load_detail(loader.receipts_from_sources())
    return loader.warehouse.detail.read()


def backfill_state_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one state report for every business date that has receipts."""
    loader = BatchLoader(*_open_bank_and_warehouse(spark, data_dir, output_dir))
    report_dates = loader.export_state_reports(loader.receipts_from_sources())
    return loader.warehouse.state_reports(report_dates)


def backfill_summary_by_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the summary by category and original date for every business date."""
    loader = BatchLoader(*_open_bank_and_warehouse(spark, data_dir, output_dir))
    loader.load_summary_by_date(loader.receipts_from_sources())
    return loader.warehouse.summary_by_date.read()


def backfill_summary_total(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the overall category and merchant summary for every business date."""
    loader = BatchLoader(*_open_bank_and_warehouse(spark, data_dir, output_dir))
    loader.load_summary_total(loader.receipts_from_sources())
    return loader.warehouse.summary_total.read()


def account_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one reporting row per local account into the account table."""
    bank, warehouse = _open_bank_and_warehouse(spark, data_dir, output_dir)
    account_table = AccountTable(spark, f"{warehouse.root}/accounts")
    account_table.refresh(bank)
    return account_table.read()


def pseudonymised_detail_export(
    spark: SparkSession, data_dir: str, secret: bytes, output_dir: str | None = None
) -> DataFrame:
    """Export all levied receipts, replacing account and verification numbers with keyed tokens."""
    bank, warehouse = _open_bank_and_warehouse(spark, data_dir, output_dir)
    return export_pseudonymised(
        bank, build_levied_receipts(bank), secret, f"{warehouse.root}/export"
    )
