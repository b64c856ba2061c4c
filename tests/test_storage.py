"""Tests for what writes to tables, reports and scratch storage change and preserve."""

import csv
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from levybook.sources.schemas import DATE, LONG, TEXT, columns
from levybook.storage.csv_reports import read_reports, write_dated_reports, write_report
from levybook.storage.progress import ProgressLog
from levybook.storage.scratch import (
    WorkingTable,
    materialize,
    materialize_union,
    get_checkpoint_dir,
)
from levybook.storage.tables import PartitionedTable
from tests.support.books import DAY, DAY_BEFORE
from tests.support.compare import list_parquet_files, collect_sorted

SCHEMA = columns(day=DATE, key=LONG, text=TEXT)
INITIAL_ROWS = [(DAY_BEFORE, 1, "a"), (DAY, 2, "b"), (DAY, 3, None)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def table(spark, frame, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    table.replace(frame(*INITIAL_ROWS))
    return table


def inject_failure(df):
    return df.withColumn(
        "text", when(col("key") == 9, raise_error("stop")).otherwise("x")
    )


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = PartitionedTable(spark, str(tmp_path / "none"), SCHEMA, "day").read()
    assert (df.schema, df.count()) == (SCHEMA, 0)


def test_replace_keeps_other_partitions(table, frame):
    table.replace(frame((DAY, 4, "c")))
    assert collect_sorted(table.read()) == [INITIAL_ROWS[0], (DAY, 4, "c")]
    assert collect_sorted(table.read([DAY_BEFORE])) == [INITIAL_ROWS[0]]


def test_replace_clears_partition_with_no_new_rows(table, frame):
    table.replace(frame(), [DAY])
    assert collect_sorted(table.read()) == [INITIAL_ROWS[0]]


def test_failed_load_leaves_table_unchanged(table, frame):
    with pytest.raises(PySparkException, match="stop"):
        table.replace(
            inject_failure(frame((DAY_BEFORE, 8, ""), (DAY, 9, ""))), [DAY_BEFORE, DAY]
        )
    assert collect_sorted(table.read()) == INITIAL_ROWS


@pytest.mark.parametrize("lost", [[], [DAY], [DAY_BEFORE, DAY]])
def test_interrupted_partition_swap_is_atomic_and_completed_by_next_write(
    table, frame, monkeypatch, lost
):
    def crash_during_swap(self, commit):
        for day in lost:
            shutil.rmtree(f"{table.path}/day={day}")
        raise OSError("killed")

    new_rows = [(None, 5, "d"), (DAY, 4, "c")]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(PartitionedTable, "_finish", crash_during_swap)
        table.replace(frame(*new_rows), [DAY_BEFORE])
    assert collect_sorted(table.read()) == new_rows
    assert collect_sorted(table.read([DAY, DAY_BEFORE])) == new_rows[1:]
    table.upsert(frame((DAY, 6, "e")), ["key"])
    assert collect_sorted(table.spark.read.parquet(table.path), *SCHEMA.names) == [
        *new_rows,
        (DAY, 6, "e"),
    ]


def test_compact_rewrites_only_fragmented_partitions(table, frame):
    unchanged_files = list_parquet_files(f"{table.path}/day={DAY_BEFORE}")
    table.append(frame(INITIAL_ROWS[1]))
    table.compact()
    assert collect_sorted(table.read()) == [*INITIAL_ROWS[:2], *INITIAL_ROWS[1:]]
    assert (
        len(list_parquet_files(table.path) - unchanged_files)
        == len(list_parquet_files(table.path)) - 1
        == 1
    )


def test_insert_new_adds_each_new_key_once_and_rewrites_nothing(table, frame):
    files = list_parquet_files(table.path)
    new_row = (DAY, 4, "c")
    table.insert_new(frame(INITIAL_ROWS[1], new_row, new_row), ["key"], [DAY])
    assert collect_sorted(table.read()) == [*INITIAL_ROWS, new_row]
    assert files < list_parquet_files(table.path)


def test_insert_new_does_not_commit_temp_files_from_interrupted_load(table, frame):
    new_df = frame((DAY, 4, "c"))
    new_df.drop("day").write.parquet(
        f"{table.path}/_temporary/0/task_0_0_m_0/day={DAY}"
    )
    table.insert_new(new_df, ["key"], [DAY])
    assert collect_sorted(table.read()) == [*INITIAL_ROWS, (DAY, 4, "c")]


def test_upsert_rewrites_only_changed_partitions(table, frame):
    unchanged_files = list_parquet_files(f"{table.path}/day={DAY_BEFORE}")
    table.upsert(frame(INITIAL_ROWS[0], (DAY, 2, "new"), (DAY, 4, "c")), ["key"])
    assert collect_sorted(table.read()) == [
        INITIAL_ROWS[0],
        (DAY, 2, "new"),
        INITIAL_ROWS[2],
        (DAY, 4, "c"),
    ]
    assert unchanged_files < list_parquet_files(table.path)


def test_upsert_of_unchanged_rows_is_noop(table, frame):
    files = list_parquet_files(table.path)
    table.upsert(frame(*INITIAL_ROWS), ["key"])
    assert list_parquet_files(table.path) == files


def read_csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_report_round_trips_special_characters(spark, frame, tmp_path):
    names = [
        "a, b",
        'the "Hills"',
        " padded ",
        "Ọ̀dàn",
        "two\nlines",
        "back\\slash",
        "#1",
        "NA",
    ]
    rows = [(DAY, key, name) for key, name in enumerate(names)]
    path = str(tmp_path / "report.csv")
    write_report(frame(*reversed(rows)), path, ["key"])
    assert read_csv_rows(path) == [
        SCHEMA.names,
        *([str(value) for value in row] for row in rows),
    ]
    assert collect_sorted(read_reports(spark, [path], SCHEMA)) == rows


def test_write_report_overwrites_only_target_file(frame, tmp_path):
    (tmp_path / "other.txt").write_text("keep")
    write_report(frame(*INITIAL_ROWS), str(tmp_path / "report.csv"), ["key"])
    write_report(frame(), str(tmp_path / "report.csv"), ["key"])
    assert read_csv_rows(tmp_path / "report.csv") == [SCHEMA.names]
    assert {path.name for path in tmp_path.glob("[!.]*")} == {"other.txt", "report.csv"}


def test_failed_export_keeps_existing_report(frame, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text("earlier")
    with pytest.raises(PySparkException, match="stop"):
        write_report(inject_failure(frame((DAY, 9, ""))), str(path), ["key"])
    assert path.read_text() == "earlier"


def test_dated_reports_write_one_file_per_date(frame, tmp_path):
    days = write_dated_reports(
        frame(*INITIAL_ROWS), "day", str(tmp_path), "{}.csv".format, ["key"]
    )
    assert days == [DAY_BEFORE, DAY]
    assert [len(read_csv_rows(tmp_path / f"{day}.csv")) for day in days] == [2, 3]


def test_progress_log_resumes_interrupted_job_and_restarts_completed_job(
    spark, tmp_path
):
    path = str(tmp_path / "runs" / "progress.txt")
    steps = ["one", "two"]
    ProgressLog(spark, path).mark("one")
    assert ProgressLog(spark, path).begin(steps) == ["two"]
    ProgressLog(spark, path).mark("two")
    assert ProgressLog(spark, path).begin(steps) == steps
    assert ProgressLog(spark, path).done == []


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("parts", [0, 3])
def test_materialize_union_accepts_zero_or_more_inputs(spark, parts):
    df = materialize_union(
        spark, (spark.range(n, n + 1) for n in range(parts)), "id long"
    )
    assert collect_sorted(df) == [(i,) for i in range(parts)]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_working_table_keeps_only_latest_version(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    before = set(checkpoint_dir.iterdir())
    with WorkingTable() as working_table:
        latest_df = working_table.store(
            working_table.store(spark.range(2)).selectExpr("id + 5 AS id")
        )
        assert collect_sorted(latest_df) == [(5,), (6,)]
        assert len(set(checkpoint_dir.iterdir()) - before) == 1
    assert set(checkpoint_dir.iterdir()) == before
