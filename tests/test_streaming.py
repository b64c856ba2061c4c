"""Streaming jobs match the batch result regardless of arrival order, batching and failures."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from levybook import Bank
from levybook.catalog import STREAMS
from levybook.sources.schemas import DATE, LONG, SOURCE_SCHEMAS, SchemaError, columns
from levybook.streaming import tables as stream_tables
from levybook.streaming.bursts import ReceiptBursts
from levybook.streaming.charges import OriginLinks
from levybook.streaming.tables import ChangeLog, AppendOnlyTable, BatchKeys
from levybook.streaming.totals import CollectionStatus, HourlyLevy
from tests.support.books import (
    DAY,
    DAY_BEFORE,
    LEVY_ACCOUNT,
    BankDataBuilder,
    make_acid,
    make_timestamp,
    write_rows,
)
from tests.support.compare import (
    assert_matches_definition,
    list_parquet_files,
    collect_sorted,
)
from tests.support.messy import generate_dirty_data


class LandingDirectory:
    """A directory where a job's source extracts arrive one file at a time."""

    def __init__(self, spark, folder, job, static_dir):
        self.spark = spark
        self.folder = folder
        self.job_type = job
        self.deliveries = 0
        for source in SOURCE_SCHEMAS:
            if source in job.sources:
                (folder / f"{source}.parquet").mkdir()
            else:
                shutil.copy(Path(static_dir, f"{source}.parquet"), folder)

    def deliver(self, tables):
        self.deliveries += 1
        for source in self.job_type.sources:
            if tables[source]:
                path = self.folder / f"{source}.parquet" / f"{self.deliveries}.parquet"
                write_rows(source, tables[source], path)

    def job(self):
        """Create a new job instance to simulate a restart."""
        return self.job_type(
            Bank.from_parquet(self.spark, self.folder), f"{self.folder}/output"
        )

    def catch_up(self):
        return self.job().catch_up(self.folder, files_per_batch=1)

    def after(self, builder):
        self.deliver(builder.tables)
        return self.catch_up()


@pytest.fixture
def inbox_of(spark, tmp_path):
    return lambda job: LandingDirectory(
        spark, tmp_path, job, BankDataBuilder.opened("1").write(tmp_path / "static")
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_and_batch_replay(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    job = STREAMS[name]
    tables = generate_dirty_data().tables
    landing = LandingDirectory(spark, tmp_path, job, messy_dir)
    original_apply = job.apply

    def apply_and_fail_before_commit(self, batch, batch_id):
        original_apply(self, batch, batch_id)
        raise OSError("lost before the commit")

    landing.deliver({source: rows[::2] for source, rows in tables.items()})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(job, "apply", apply_and_fail_before_commit)
        landing.catch_up()
    landing.deliver({source: rows[1::2] for source, rows in tables.items()})
    assert_matches_definition(landing.catch_up(), f"stream_{name}", messy_dir)

    files = list_parquet_files(tmp_path)
    landing.catch_up()
    assert list_parquet_files(tmp_path) == files


def test_late_log_row_replaces_null_link_for_backdated_charge(inbox_of):
    landing = inbox_of(OriginLinks)
    charge_data = BankDataBuilder()
    log_data = BankDataBuilder()
    charge_data.charge("L", "1", make_timestamp(day=DAY_BEFORE))
    for leg in charge_data.tables["htd"]:
        leg["pstd_date"] = make_timestamp()
    log_data.attempt("T", "1", "L", make_timestamp(day=DAY_BEFORE), make_timestamp())
    assert collect_sorted(landing.after(charge_data)) == [
        (DAY_BEFORE, None, None, None, None, make_acid("1"))
    ]
    assert collect_sorted(landing.after(log_data)) == [
        (DAY_BEFORE, "1", "T", DAY_BEFORE, 2, make_acid("1"))
    ]


def test_successful_retry_stays_collected_after_later_failure(inbox_of):
    landing = inbox_of(CollectionStatus)
    first_attempt = BankDataBuilder()
    retries = BankDataBuilder()
    first_attempt.attempt("T", "1", None, coll_flg="N")
    retries.attempt("T", "1", "L", collected=make_timestamp("13:00"))
    retries.attempt("T", "1", None, collected=make_timestamp("14:00"), coll_flg="N")
    status_cols = ("attempts", "status", "last_attempt", "collected_at", "chrg_tran_id")
    assert collect_sorted(landing.after(first_attempt), *status_cols) == [
        (1, "PENDING", make_timestamp(), None, None)
    ]
    assert collect_sorted(landing.after(retries), *status_cols) == [
        (3, "COLLECTED", make_timestamp("14:00"), make_timestamp("13:00"), "L")
    ]


def build_receipt_and_burst_data(account_numbers, days):
    """Build a levied receipt and a burst of small credits for each account and day."""
    builder = BankDataBuilder()
    for account_number in account_numbers:
        for day in days:
            builder.levied(
                f"T{account_number}", "0", account_number, when=make_timestamp(day=day)
            )
            for leg_number in range(3):
                builder.leg(
                    f"S{account_number}",
                    leg_number,
                    "C",
                    account_number,
                    4000,
                    make_timestamp(day=day),
                )
    return builder


@pytest.mark.parametrize("name", STREAMS)
def test_micro_batch_writes_only_affected_keys(spark, tmp_path, name):
    account_numbers = [str(number) for number in range(200)]
    full_data = BankDataBuilder.opened("new", *account_numbers)
    history = build_receipt_and_burst_data(account_numbers, [DAY_BEFORE, DAY])
    new_data = build_receipt_and_burst_data(["new"], [DAY])
    for source, rows in full_data.tables.items():
        rows += history.tables[source] + new_data.tables[source]
    landing = LandingDirectory(
        spark, tmp_path, STREAMS[name], full_data.write(tmp_path / "whole")
    )
    landing.after(history)
    existing_files = list_parquet_files(tmp_path / "output")

    assert_matches_definition(
        landing.after(new_data), f"stream_{name}", tmp_path / "whole"
    )
    new_files = list_parquet_files(tmp_path / "output") - existing_files
    assert all(file.parent.name.endswith(str(DAY)) for file in new_files)
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 6


KEYED_SCHEMA = columns(day=DATE, key=LONG, value=LONG)


def test_lookup_pushes_down_bucket_filter_to_sorted_parquet_files(
    spark, tmp_path, capsys
):
    table = AppendOnlyTable(spark, str(tmp_path), KEYED_SCHEMA, "day", "key")
    df = spark.range(20_000).selectExpr(
        f"DATE '{DAY}' AS day", "id AS key", "-id AS value"
    )
    table.record(df, [DAY])
    for file in list_parquet_files(tmp_path):
        buckets = pq.ParquetFile(file).read()["bucket"].to_pylist()
        assert buckets == sorted(buckets)
    keys = BatchKeys(spark.range(7, 8), "id")
    table.recall(keys, [DAY]).explain("formatted")
    assert f"EqualTo(bucket,{keys.buckets[0]})" in capsys.readouterr().out
    assert collect_sorted(table.recall(keys, [DAY]), "value") == [(-7,)]


def test_change_log_compaction_keeps_only_latest_versions(spark, tmp_path, monkeypatch):
    def make_df(*pairs):
        return spark.createDataFrame([(DAY, *pair) for pair in pairs], KEYED_SCHEMA)

    monkeypatch.setattr(stream_tables, "LOADS_PER_DAY", 2)
    change_log = ChangeLog(spark, str(tmp_path), KEYED_SCHEMA, "day", "key")
    change_log.put(make_df((1, 10), (1, 11), (2, 20), (3, 30)), [DAY])
    change_log.put(make_df((1, 12)), [DAY], stale=make_df((1, 10), (2, 20)))
    assert collect_sorted(change_log.current(), "value") == [(12,), (30,)]
    change_log.put(make_df((4, 40)), [DAY])
    assert collect_sorted(change_log.read(), "value") == [(12,), (30,), (40,)]


def test_stream_reads_date_partitioned_ledger(spark, messy_dir, tmp_path):
    landing = LandingDirectory(spark, tmp_path, HourlyLevy, messy_dir)
    ledger_path = str(tmp_path / "htd.parquet")
    Bank.from_parquet(spark, messy_dir).raw("htd").write.parquet(
        ledger_path, "append", "tran_date"
    )
    assert_matches_definition(landing.catch_up(), "stream_levy_hourly", messy_dir)


def test_stream_fails_to_start_when_source_column_is_missing(
    spark, messy_dir, tmp_path
):
    landing = LandingDirectory(spark, tmp_path, HourlyLevy, messy_dir)
    ledger_path = str(tmp_path / "htd.parquet")
    Bank.from_parquet(spark, messy_dir).raw("htd").drop("del_flg").write.parquet(
        ledger_path, "append"
    )
    with pytest.raises(SchemaError, match="del_flg is missing"):
        landing.catch_up()


def build_small_credit_data(*minutes_from_midnight):
    builder = BankDataBuilder()
    for minutes in minutes_from_midnight:
        builder.leg(
            f"T{minutes}",
            1,
            "C",
            "1",
            4000,
            make_timestamp("00:00") + timedelta(minutes=minutes),
        )
    return builder


@pytest.mark.parametrize("bridge", [-1, 1])
def test_late_credit_merges_two_bursts_across_midnight(inbox_of, bridge):
    landing = inbox_of(ReceiptBursts)
    assert collect_sorted(
        landing.after(build_small_credit_data(-20, -10, -9, 9, 10, 20)), "credits"
    ) == [(3,), (3,)]
    merged_burst = (
        make_acid("1"),
        make_timestamp("23:40", DAY_BEFORE),
        make_timestamp("00:20", DAY),
        7,
        28_000,
    )
    assert collect_sorted(landing.after(build_small_credit_data(bridge))) == [
        merged_burst
    ]


def test_multi_day_burst_extends_at_either_end(inbox_of):
    landing = inbox_of(ReceiptBursts)
    five_days_in_minutes = 5 * 24 * 60
    landing.after(build_small_credit_data(*range(0, five_days_in_minutes, 10)))
    assert collect_sorted(
        landing.after(build_small_credit_data(five_days_in_minutes)), "credits"
    ) == [(721,)]
    assert collect_sorted(landing.after(build_small_credit_data(-10)), "credits") == [
        (722,)
    ]


def test_job_stays_active_with_processing_time_trigger(inbox_of):
    landing = inbox_of(HourlyLevy)
    builder = BankDataBuilder()
    builder.charge("L", "1", make_timestamp("12:59:59"))
    job = landing.job()
    landing.deliver(builder.tables)
    query = job.follow(landing.folder, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted(job.result()) == [
        (make_acid(LEVY_ACCOUNT), make_timestamp("12:00"), 1, 50, 0)
    ]
