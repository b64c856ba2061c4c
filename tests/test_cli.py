"""Tests for the command-line interface."""

import json
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException
from levybook.cli import main, read_remote_tables
from tests.support.books import DAY, DAY_BEFORE, BankDataBuilder, make_timestamp
from tests.support.compare import collect_sorted

YESTERDAY = date.today() - timedelta(days=1)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on three days of data and returns the output directory."""
    builder = BankDataBuilder.opened("1", "2")
    builder.add("crm_accounts", orgkey="C-1", bank_id="NG")
    for day in (DAY_BEFORE, DAY, YESTERDAY):
        builder.levied("T", "2", "1", when=make_timestamp(day=day))
    builder.attempt("unpaid", "1", None, coll_flg="N")
    data_dir = builder.write(tmp_path / "data")
    output_dir = tmp_path / "output"

    def run_command(*args):
        main([*args, "--data", data_dir, "--output", str(output_dir)])
        return output_dir

    return run_command


def test_daily_defaults_to_yesterday(run, capsys):
    (report_path,) = run("daily").glob("state_reports/*.csv")
    assert report_path.read_text().splitlines() == [
        "datee,state,corporate,individual,transaction_count,cumulative_amount_charged",
        f"{YESTERDAY},NA,0,1,1,50",
    ]
    assert "summary_total" in capsys.readouterr().out


def test_reload_adds_missing_dates_after_partial_backfill(run, tmp_path):
    output_dir = run("backfill", "--dates", "2023-11-01", "19-NOV-2023")
    assert len(list(output_dir.glob("state_reports/*.csv"))) == 2
    run("reload", "--late", str(tmp_path / "data"))
    assert len(list(output_dir.glob("state_reports/*.csv"))) == 3
    (report_path,) = output_dir.glob("reloads/*.csv")
    assert report_path.read_text().splitlines()[1:] == [
        f"{DAY_BEFORE},1,1,0,0",
        f"{DAY},1,1,0,0",
        f"{YESTERDAY},0,1,1,0",
    ]


def test_restate_with_unchanged_data_produces_zero_adjustments(run):
    run("restate")
    lines = (run("restate") / "adjustments_2.csv").read_text().splitlines()
    assert {line.rpartition(",")[2] for line in lines} == {"adjustment", "0.00"}


def test_report_uses_run_date_and_fails_if_output_exists(spark, run):
    output_dir = run("report", "uncollected_levy_ageing", "--run-date", "2023-12-01")
    assert collect_sorted(spark.read.parquet(str(output_dir))) == [
        ("1", 1, 0, 1, 0, DAY, 50)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        run("report", "customer_bvn")


@pytest.mark.parametrize(
    "command, table, rows",
    [
        ("merge-ledger", ".", 12),
        ("refresh-accounts", ".", 7),
        ("validate", "htd", 0),
        ("export", ".", 3),
        ("refresh-copy", "stamp_duty.parquet", 4),
        ("stream collection_status", "view", 4),
    ],
)
def test_command_writes_table_with_expected_row_count(
    spark, run, monkeypatch, command, table, rows
):
    # The secret is a dummy value.
    monkeypatch.setenv("LEVYBOOK_EXPORT_SECRET", "made-up")
    assert spark.read.parquet(str(run(*command.split()) / table)).count() == rows


def test_passwords_are_read_from_environment_variables(tmp_path, monkeypatch):
    # The JDBC URL and password are dummy values.
    table_config = {
        "url": "jdbc:example",
        "table": "htd",
        "properties": {"password": "$CORE_PASSWORD"},
    }
    monkeypatch.setenv("CORE_PASSWORD", "made-up")
    (tmp_path / "tables.json").write_text(json.dumps({"htd": table_config}))
    assert read_remote_tables(tmp_path / "tables.json")["htd"].properties == {
        "password": "made-up"
    }


@pytest.mark.parametrize(
    "arguments", ["daily --run-date soon", "report no_such", "daily --conf x"]
)
def test_invalid_arguments_exit_with_usage_error(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments.split())
