"""Tests for load jobs: daily runs, backfills, reloads, ledger merges and account refreshes."""

import shutil
from datetime import date, timedelta
from decimal import Decimal

import pytest

from levybook import Bank
from levybook.plans import queries
from levybook.plans.account_table import AccountTable
from levybook.plans.backfill import run_backfill
from levybook.plans.daily import STEPS, run_day
from levybook.plans.ledger_copy import DeduplicatedLedger
from levybook.plans.loads import BatchLoader
from levybook.plans.reload import (
    find_affected_run_dates,
    refile_late_rows,
    reload_late_rows,
)
from levybook.plans.restatement import VersionedFilingStore, list_adjustments
from levybook.plans.warehouse import Warehouse
from levybook.sources.schemas import SchemaError
from levybook.storage.tables import PartitionedTable
from tests.support.books import DAY, DAY_BEFORE, BankDataBuilder, make_timestamp
from tests.support.compare import (
    assert_matches_definition,
    collect_multiset,
    list_parquet_files,
    collect_sorted,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def build_two_day_data():
    builder = BankDataBuilder.opened("1", "2", "3")
    builder.add("crm_accounts", orgkey="C-1", bank_id="NG")
    builder.levied("T1", "2", "1", when=make_timestamp(day=DAY_BEFORE))
    builder.levied("T1", "2", "1", 30_000)
    return builder


def collect_filed_outputs(warehouse, day):
    """Collect the state report, detail and summary rows for a date."""
    tables = (warehouse.detail, warehouse.summary_by_date, warehouse.summary_total)
    return [
        collect_multiset(warehouse.state_reports([day])),
        *(collect_multiset(table.read([day])) for table in tables),
    ]


def test_backfill_output_matches_daily_run(spark, messy_dir, warehouse, tmp_path):
    bank = Bank.from_parquet(spark, messy_dir)
    daily_warehouse = Warehouse(spark, str(tmp_path / "other"))
    run_day(bank, daily_warehouse, DAY)
    interrupted_loader = BatchLoader(bank, warehouse, [DAY_BEFORE, DAY])
    interrupted_loader.load_detail(interrupted_loader.receipts_from_sources())
    run_backfill(bank, warehouse)
    assert collect_filed_outputs(warehouse, DAY) == collect_filed_outputs(
        daily_warehouse, DAY
    )
    assert_matches_definition(warehouse.detail.read(), "backfill_detail", messy_dir)


def test_daily_run_stops_on_failure_and_resumes_from_failed_step(
    spark, warehouse, tmp_path, monkeypatch
):
    bank = build_two_day_data().bank(spark, tmp_path)

    def raise_disk_full(*args):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(BatchLoader, "export_state_report", raise_disk_full)
        run_day(bank, warehouse, "19-NOV-2023")
    assert not warehouse.summary_by_date.partitions()
    detail_files = list_parquet_files(warehouse.detail.path)

    assert run_day(bank, warehouse, DAY) == [
        "state_report",
        "summary_by_date",
        "summary_total",
    ]
    assert list_parquet_files(warehouse.detail.path) == detail_files
    assert collect_sorted(
        warehouse.control_totals([DAY]), "output", "row_count", "total"
    ) == [
        ("detail", 1, 30_000),
        ("links", 1, None),
        ("pairs", 1, 50),
        ("state_report", 1, 50),
        ("summary_by_date", 1, 50),
        ("summary_total", 3, 50),
    ]


def test_rerun_with_empty_sources_clears_stale_rows(
    spark, warehouse, empty_dir, tmp_path
):
    run_day(build_two_day_data().bank(spark, tmp_path), warehouse, DAY)
    assert run_day(Bank.from_parquet(spark, empty_dir), warehouse, DAY) == list(STEPS)
    non_empty_outputs_df = warehouse.control_totals([DAY]).where("row_count > 0")
    assert collect_sorted(non_empty_outputs_df) == [(DAY, "summary_total", 2, None)]


def test_daily_run_validates_source_schemas_before_writing(
    spark, warehouse, empty_dir, tmp_path
):
    bank = Bank.from_parquet(spark, empty_dir).replacing(pwt_wht_states=spark.range(1))
    with pytest.raises(SchemaError, match="pwt_wht_states"):
        run_day(bank, warehouse, DAY)
    assert not list(tmp_path.iterdir())


def test_backfill_clears_stale_report_for_date_without_rows(spark, warehouse, tmp_path):
    def export_reports(builder, subdir):
        loader = BatchLoader(builder.bank(spark, tmp_path / subdir), warehouse)
        return loader.export_state_reports(loader.receipts_from_sources())

    builder = build_two_day_data()
    assert export_reports(builder, "first") == [DAY_BEFORE, DAY]
    builder.tables["stamp_duty"].pop()
    assert export_reports(builder, "second") == [DAY_BEFORE]
    assert collect_sorted(warehouse.state_reports([DAY_BEFORE, DAY]), "datee") == [
        (DAY_BEFORE,)
    ]


def november_timestamp(day):
    return make_timestamp(day=date(2023, 11, day))


@pytest.fixture
def late_arrival(spark, tmp_path):
    """Return Bank instances for the initial data, the late-arriving rows, and both combined."""
    builder = BankDataBuilder.opened("1", "2", "3")
    late_builder = BankDataBuilder()
    builder.add("crm_accounts", orgkey="C-1", bank_id="NG")
    builder.levied("untouched", "2", "1", when=november_timestamp(1))
    builder.levied(
        "gets another sender",
        "2",
        "1",
        when=november_timestamp(2),
        charged=november_timestamp(5),
    )
    late_builder.leg("gets another sender", 3, "D", "3", 1, november_timestamp(2))
    builder.payment("logged late", "2", "1", when=november_timestamp(7))
    builder.charge("L", "1", november_timestamp(9))
    for leg in builder.tables["htd"][-2:]:
        leg["tran_date"] = date(2023, 11, 8)
    late_builder.attempt(
        "logged late", "1", "L", november_timestamp(7), november_timestamp(9)
    )
    initial_bank = builder.bank(spark, tmp_path / "before")
    for source, rows in late_builder.tables.items():
        builder.tables[source] += rows
    return (
        initial_bank,
        late_builder.bank(spark, tmp_path / "late"),
        builder.bank(spark, tmp_path / "after"),
    )


def test_late_rows_affect_transaction_and_charge_dates(late_arrival):
    _, late_bank, updated_bank = late_arrival
    assert [day.day for day in find_affected_run_dates(updated_bank, late_bank)] == [
        2,
        5,
        8,
    ]


def test_reload_reports_changes_and_is_idempotent(late_arrival, warehouse, tmp_path):
    initial_bank, late_bank, updated_bank = late_arrival
    run_backfill(initial_bank, warehouse)
    changes_df = refile_late_rows(updated_bank, warehouse, late_bank)
    assert [(day.day, *counts) for day, *counts in collect_sorted(changes_df)] == [
        (1, 1, 1, 0, 0),
        (5, 1, 1, 1, 1),
        (8, 0, 1, 1, 0),
    ]
    outputs = {
        "backfill_detail": warehouse.detail.read(),
        "backfill_summary_total": warehouse.summary_total.read(),
        "backfill_state_report": warehouse.state_reports(
            [row[0] for row in collect_sorted(changes_df)]
        ),
    }
    for name, df in outputs.items():
        assert_matches_definition(df, name, tmp_path / "after")

    files = list_parquet_files(warehouse.detail.path)
    rerun_changes_df = reload_late_rows(updated_bank, warehouse, late_bank)
    assert set(collect_sorted(rerun_changes_df, "rows_added", "rows_removed")) == {
        (0, 0)
    }
    assert list_parquet_files(warehouse.detail.path) == files


def collect_all_outputs(warehouse, day):
    staging_outputs = (
        collect_multiset(table.read([day]))
        for table in (warehouse.pairs, warehouse.links)
    )
    return [*staging_outputs, *collect_filed_outputs(warehouse, day)]


@pytest.fixture(scope="module")
def late_receipt(spark, tmp_path_factory):
    """Return Bank instances for the initial data, a late receipt and both, plus a clean run's outputs."""
    base_dir = tmp_path_factory.mktemp("late")
    builder = build_two_day_data()
    late_builder = BankDataBuilder()
    initial_bank = builder.bank(spark, base_dir / "before")
    for target_builder in (builder, late_builder):
        target_builder.levied("T2", "3", "1")
    updated_bank = builder.bank(spark, base_dir / "after")
    clean_warehouse = Warehouse(spark, str(base_dir / "clean"))
    run_day(updated_bank, clean_warehouse, DAY)
    return (
        initial_bank,
        late_builder.bank(spark, base_dir / "late"),
        updated_bank,
        collect_all_outputs(clean_warehouse, DAY),
    )


@pytest.mark.parametrize(
    "step, job", [*((step, "reload") for step in STEPS), ("links", "backfill")]
)
def test_resumed_run_preserves_intervening_reload_or_backfill(
    late_receipt, warehouse, step, job
):
    initial_bank, late_bank, updated_bank, expected = late_receipt
    run_day(initial_bank, warehouse, DAY, stop_after=step)
    if job == "reload":
        refile_late_rows(updated_bank, warehouse, late_bank)
    else:
        run_backfill(updated_bank, warehouse)
    run_day(updated_bank, warehouse, DAY)
    assert collect_all_outputs(warehouse, DAY) == expected


def test_daily_run_defaults_to_yesterday(spark, empty_dir):
    yesterday = date.today() - timedelta(days=1)
    assert set(collect_multiset(queries.daily_run(spark, empty_dir), "week_date")) == {
        (yesterday,)
    }


def test_filing_versions_are_published_atomically(spark, late_receipt, tmp_path):
    (initial_bank, _, updated_bank, expected), store = (
        late_receipt,
        VersionedFilingStore(spark, str(tmp_path)),
    )
    assert store.publish(initial_bank) == 1
    v1_outputs = collect_filed_outputs(store.version(), DAY)
    assert store.publish(updated_bank, stop_after="summary_by_date") == 1
    assert collect_filed_outputs(store.version(), DAY) == v1_outputs
    with pytest.raises(LookupError):
        store.version(2)

    assert store.publish(updated_bank) == 2
    assert (
        collect_filed_outputs(store.version(1), DAY),
        collect_filed_outputs(store.version(), DAY),
    ) == (v1_outputs, expected[2:])
    adjustments_df = list_adjustments(store.figures(1), store.figures())
    assert collect_sorted(adjustments_df.where("adjustment != 0")) == [
        (DAY, "state_report", "NA", 50, 100, 50),
        (DAY, "summary_total", "INTRABANK", 50, 100, 50),
    ]


def test_ledger_merge_deduplicates_legs(spark, messy_dir, tmp_path):
    bank = Bank.from_parquet(spark, messy_dir)
    ledger = DeduplicatedLedger(spark, str(tmp_path))
    source_df = bank.raw("htd")
    ledger.merge(source_df.where("hour(rcre_time) <= 12"))
    ledger.merge(source_df.where("hour(rcre_time) >= 12"))
    assert collect_multiset(ledger.table.read()) == collect_multiset(
        bank.ledger.distinct()
    )
    files = list_parquet_files(tmp_path)
    ledger.merge(source_df)
    with pytest.raises(SchemaError):
        ledger.merge(source_df.drop("bank_id"))
    assert list_parquet_files(tmp_path) == files


def test_deduplicated_ledger_control_totals(spark, tmp_path):
    builder = BankDataBuilder()
    ledger = DeduplicatedLedger(spark, str(tmp_path / "copy"))
    builder.payment("T1", "1", "2", "10.50")
    builder.leg("T2", 1, "C", "1", 7, tran_date=DAY_BEFORE, del_flg="Y")
    ledger.merge(builder.bank(spark, tmp_path).raw("htd"))
    assert collect_sorted(ledger.control_totals()) == [
        ("NG", DAY_BEFORE, 1, 1, 1, 0, 7),
        ("NG", DAY, 2, 1, 0, Decimal("10.50"), Decimal("10.50")),
    ]


def test_account_refresh_upserts_without_deleting(spark, tmp_path):
    account_table = AccountTable(spark, str(tmp_path / "accounts"))
    old_snapshot = BankDataBuilder()
    new_snapshot = BankDataBuilder()
    old_snapshot.account("closed")
    old_snapshot.account("renamed")
    new_snapshot.account("renamed", account_name="New Name")
    new_snapshot.account("opened")
    account_table.refresh(old_snapshot.bank(spark, tmp_path / "monday"))
    bank = new_snapshot.bank(spark, tmp_path / "tuesday")
    account_table.refresh(bank)
    assert collect_sorted(account_table.read(), "account_no", "account_name") == [
        ("closed", "Holder of closed"),
        ("opened", "Holder of opened"),
        ("renamed", "New Name"),
    ]
    files = list_parquet_files(tmp_path / "accounts")
    account_table.refresh(bank)
    assert list_parquet_files(tmp_path / "accounts") == files


def test_account_refresh_retains_closed_account_after_crash_during_swap(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "accounts")
    old_snapshot = BankDataBuilder()
    new_snapshot = BankDataBuilder()
    old_snapshot.account("closed")
    new_snapshot.account("opened")
    AccountTable(spark, path, buckets=1).refresh(
        old_snapshot.bank(spark, tmp_path / "monday")
    )
    account_table = AccountTable(spark, path, buckets=99)
    bank = new_snapshot.bank(spark, tmp_path / "tuesday")

    def crash_during_swap(table, commit):
        shutil.rmtree(f"{path}/bucket=0")
        raise OSError("killed")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(PartitionedTable, "_finish", crash_during_swap)
        account_table.refresh(bank)
    assert collect_sorted(account_table.read(), "account_no") == [
        ("closed",),
        ("opened",),
    ]
    account_table.refresh(bank)
    stored_rows = collect_sorted(spark.read.parquet(path), "account_no", "bucket")
    assert stored_rows == [("closed", 0), ("opened", 0)]
