"""The command line, through which a scheduler starts the jobs. A failed job ends in an error."""

import argparse
import inspect
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from levybook.catalog import REPORTS, STREAMS
from levybook.functions.dates import date_range, parse_run_date
from levybook.plans.account_table import AccountTable
from levybook.plans.backfill import run_backfill
from levybook.plans.daily import STEPS, run_day
from levybook.plans.export import export_pseudonymised
from levybook.plans.ledger_copy import DeduplicatedLedger
from levybook.plans.reload import refile_late_rows
from levybook.plans.restatement import LINE_KEY, VersionedFilingStore, list_adjustments
from levybook.plans.warehouse import Warehouse
from levybook.session import build_session
from levybook.sources.bank import Bank
from levybook.sources.copy import SourceCopy
from levybook.sources.extract import Extract, RemoteTable
from levybook.sources.validation import validate_sources
from levybook.stages.receipts import build_levied_receipts
from levybook.storage.csv_reports import write_report

SECRET_ENV_VAR = "LEVYBOOK_EXPORT_SECRET"


def _show_all_rows(rows: DataFrame) -> None:
    """Print all of a result that has a row for each output, source, rule or date."""
    rows.orderBy(rows.columns).show(rows.count(), truncate=False)


def daily(bank: Bank, options: Namespace) -> None:
    """Produce all outputs of one business date, or finish a run that stopped."""
    warehouse = Warehouse(bank.spark, options.output)
    day = parse_run_date(options.run_date)
    run_day(bank, warehouse, day, options.stop_after)
    if options.stop_after is None:
        _show_all_rows(warehouse.control_totals([day]))


def backfill(bank: Bank, options: Namespace) -> None:
    """Load the detail, state reports and summaries of many business dates in one pass."""
    run_dates = date_range(*sorted(options.dates)) if options.dates else None
    run_backfill(bank, Warehouse(bank.spark, options.output), run_dates)


def reload(bank: Bank, options: Namespace) -> None:
    """File again the dates that late ledger and log rows have changed, and keep a report."""
    late = Bank.from_parquet(bank.spark, options.late)
    changes = refile_late_rows(bank, Warehouse(bank.spark, options.output), late)
    path = f"{options.output}/reloads/reload_{datetime.now():%Y-%m-%d_%H%M%S}.csv"
    write_report(changes, path, ["week_date"])
    _show_all_rows(changes.where("rows_added + rows_removed > 0"))


def restate(bank: Bank, options: Namespace) -> None:
    """Publish all dates' outputs as a new version, and list the adjustments to the last."""
    filings = VersionedFilingStore(bank.spark, options.output)
    if (number := filings.publish(bank)) > 1:
        adjustments = list_adjustments(
            filings.figures(number - 1), filings.figures(number)
        )
        write_report(
            adjustments, f"{options.output}/adjustments_{number}.csv", LINE_KEY
        )


def export(bank: Bank, options: Namespace) -> None:
    """Export the receipts with pseudonyms, under the key in LEVYBOOK_EXPORT_SECRET."""
    secret = os.environ.get(SECRET_ENV_VAR, "").encode()
    export_pseudonymised(bank, build_levied_receipts(bank), secret, options.output)


def refresh_copy(bank: Bank, options: Namespace) -> None:
    """Bring a copy of the sources up to date with an extract, slice by slice."""
    _show_all_rows(
        SourceCopy(bank.spark, options.output).refresh_all(bank).where("replaced")
    )


def validate(bank: Bank, options: Namespace) -> None:
    """Check the sources and copy their broken rows to a quarantine."""
    _show_all_rows(validate_sources(bank, options.output))


def merge_ledger(bank: Bank, options: Namespace) -> None:
    """Merge an extract's ledger into the cluster's copy of the ledger."""
    DeduplicatedLedger(bank.spark, options.output).merge(bank.raw("htd"))


def refresh_accounts(bank: Bank, options: Namespace) -> None:
    """Upsert an extract's accounts into the account dimension."""
    AccountTable(bank.spark, options.output).refresh(bank)


def stream(bank: Bank, options: Namespace) -> None:
    """Keep a table up to date while files arrive."""
    job = STREAMS[options.name](bank, options.output)
    job.follow(options.data, options.every).awaitTermination()


def report(bank: Bank, options: Namespace) -> None:
    """Write an audit, report or model result as a new Parquet folder."""
    query = REPORTS[options.name]
    given = {"run_date": options.run_date, "seed": options.seed}
    taken = {
        name: given[name]
        for name in inspect.signature(query).parameters
        if name in given
    }
    query(bank.spark, options.data, **taken).write.parquet(options.output)


def extract(bank: Bank, options: Namespace) -> None:
    """Copy the sources from their databases into the data folder."""
    tables = read_remote_tables(options.tables)
    chosen = {
        name: getattr(options, name)
        for name in ("since", "connections", "recheck_from")
    }
    checks = Extract(bank.spark, tables, options.data, **chosen).run()
    _show_all_rows(checks)
    if not checks.where("NOT complete").isEmpty():
        raise SystemExit("The copy and the database differ in their number of rows")


def read_remote_tables(path: Path) -> dict[str, RemoteTable]:
    """The `RemoteTable` of each source from a JSON file.

    ``$NAME`` in a property stands for that environment variable, which keeps passwords out of it.
    """
    tables = {}
    for source, entry in json.loads(path.read_text(encoding="utf-8")).items():
        written = entry.get("properties", {})
        properties = {
            name: Template(text).substitute(os.environ)
            for name, text in written.items()
        }
        tables[source] = RemoteTable(entry["url"], entry["table"], properties)
    return tables


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _format_choices_help(entries: dict[str, Callable]) -> str:
    lines = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in entries.items()
    )
    return "\n".join(["NAME is one of:", *lines])


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, each described by its function's docstring."""
    parser = argparse.ArgumentParser(
        prog="levybook", description="Levy reporting on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, names: dict | None = None) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
            epilog=_format_choices_help(names) if names else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(job=job)
        if names:
            added.add_argument("name", choices=names, metavar="NAME")
        added.add_argument(
            "--data", required=True, help="folder of <source>.parquet extracts"
        )
        if job is not extract:
            added.add_argument("--output", required=True, help="where the job writes")
        added.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
        return added

    run_date = {
        "type": parse_run_date,
        "help": "2023-11-19 or 19-NOV-2023; default: yesterday",
    }
    added = command(daily)
    added.add_argument("--run-date", **run_date)
    added.add_argument(
        "--stop-after", choices=STEPS, help="leave the later steps for another run"
    )
    command(backfill).add_argument(
        "--dates",
        type=parse_run_date,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="default: all",
    )
    command(reload).add_argument(
        "--late",
        required=True,
        help="folder with only the late rows of htd and stamp_duty",
    )
    command(restate)
    command(export)
    command(refresh_copy)
    command(validate)
    command(merge_ledger)
    command(refresh_accounts)
    command(stream, STREAMS).add_argument(
        "--every", help="an interval such as '5 minutes'; default: stop when caught up"
    )
    added = command(report, REPORTS)
    added.add_argument("--run-date", **run_date)
    added.add_argument("--seed", type=int, default=0, help="for a random sample")
    added = command(extract)
    added.add_argument(
        "--tables", type=Path, required=True, help="JSON file of the remote tables"
    )
    added.add_argument(
        "--since", type=parse_run_date, help="first day of ledger and log to copy"
    )
    added.add_argument(
        "--recheck-from",
        type=parse_run_date,
        help="first day to read even if its size is the same",
    )
    added.add_argument("--connections", type=int, default=Extract.connections)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("levybook").setLevel(logging.INFO)
    spark = build_session(settings=dict(options.conf))
    options.job(Bank.from_parquet(spark, options.data), options)
