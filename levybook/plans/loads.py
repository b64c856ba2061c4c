"""Load steps shared by the daily run, backfills and reloads."""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from levybook.functions.dates import day_of
from levybook.operators.joins import collect_distinct_values
from levybook.plans.warehouse import Warehouse, create_dates_df, report_name
from levybook.sources.bank import Bank
from levybook.stages import summaries
from levybook.stages.charges import pair_charges
from levybook.stages.links import link_origins, get_receipt_links
from levybook.stages.receipts import (
    build_detail_rows,
    build_levied_receipts,
    build_receipts_for_dates,
    build_receipts_from_stored_links,
)
from levybook.storage.csv_reports import write_dated_reports, write_report


class BatchLoader:
    """Load the warehouse for ``run_dates`` (default: every business date in the ledger).

    The run date is a join key rather than a loop variable, so a year takes the same number of
    ledger scans as a day. Each load is idempotent: it fully overwrites these dates and leaves all
    others unchanged.
    """

    def __init__(
        self, bank: Bank, warehouse: Warehouse, run_dates: Sequence[date] | None = None
    ):
        self.bank = bank
        self.warehouse = warehouse
        self.run_dates = run_dates
        self._charged = bank if run_dates is None else bank.on_dates(run_dates)

    def supersede_daily_runs(self) -> None:
        """Prevent earlier daily runs for these dates from overwriting this load with stale data.

        Reset their progress so that interrupted runs restart from the beginning, and refresh their
        staged pairs and links.
        """
        started_dates = self.warehouse.daily_run_dates()
        if affected_dates := started_dates and sorted(
            started_dates.intersection(self._dates())
        ):
            for day in affected_dates:
                self.warehouse.progress(str(day)).reset()
            loader = BatchLoader(self.bank, self.warehouse, affected_dates)
            loader.stage_pairs()
            loader.stage_links()

    def stage_pairs(self) -> None:
        """Stage the levy charges as pairs of legs."""
        self.warehouse.pairs.replace(pair_charges(self._charged), self._dates())

    def stage_links(self) -> None:
        """Stage the links between the staged pairs and their receipts."""
        pairs = self.warehouse.pairs.read(self.run_dates)
        log = self.bank.logged_on(
            collect_distinct_values(pairs, day_of("dr_pstd_date"))
        ).collections
        links = link_origins(pairs.withColumnRenamed("cr_tran_date", "run_date"), log)
        self.warehouse.links.replace(links, self._dates())

    def receipts_from_links(self) -> DataFrame:
        """Build the levied receipts referenced by the staged links."""
        links = get_receipt_links(self.warehouse.links.read(self.run_dates))
        return build_receipts_from_stored_links(self.bank, links)

    def receipts_from_sources(self) -> DataFrame:
        """Build the levied receipts from the sources, skipping pairing and both staging tables."""
        if self.run_dates is None:
            return build_levied_receipts(self.bank)
        return build_receipts_for_dates(self.bank, self.run_dates)

    def stage_receipts(self, receipts: DataFrame) -> DataFrame:
        """Stage the receipts' reporting columns and read them back for downstream loads."""
        self.warehouse.receipts.replace(receipts, self._dates())
        return self.staged_receipts()

    def staged_receipts(self) -> DataFrame:
        """Read the most recently staged receipts for the run dates."""
        return self.warehouse.receipts.read(self._dates())

    def load_detail(self, receipts: DataFrame, staged: bool = False) -> None:
        """Load the detail table. ``staged`` receipts are date-partitioned and need no shuffle."""
        self.warehouse.detail.replace(
            build_detail_rows(self.bank, receipts), self._dates(), staged
        )

    def export_state_report(self, day: date, path: str | None = None) -> str:
        """Write a date's state report from the detail table, even if empty, and return its path."""
        path = path or self.warehouse.report_path(day)
        report = summaries.state_report(self.bank, self.warehouse.detail.read([day]))
        write_report(report, path, ["state"])
        return path

    def export_state_reports(self, receipts: DataFrame) -> list[date]:
        """Write a state report for each date that has rows, and return those dates.

        A previously exported run date that no longer has rows is overwritten with an empty report.
        """
        report_dir = self.warehouse.report_folder
        prior_dates = set(self.warehouse.reported_days())
        reports = summaries.state_report(self.bank, receipts)
        exported_dates = write_dated_reports(
            reports, "datee", report_dir, report_name, ["state"]
        )
        if remaining_dates := prior_dates.difference(exported_dates):
            for day in remaining_dates.intersection(self._dates()):
                write_report(
                    reports.limit(0), self.warehouse.report_path(day), ["state"]
                )
        return exported_dates

    def load_summary_by_date(self, receipts: DataFrame) -> None:
        """Load the summary by category and original date."""
        summary = summaries.summary_by_date(self.bank, receipts)
        self.warehouse.summary_by_date.replace(summary, self._dates())

    def load_summary_total(self, receipts: DataFrame) -> None:
        """Load the overall summary, committing its category and merchant rows together."""
        run_dates = create_dates_df(self.bank.spark, list(self._dates()), "tran_date")
        summary = summaries.summary_total(self._charged, receipts, run_dates)
        self.warehouse.summary_total.replace(summary, self._dates())

    def load_all_summaries(self, receipts: DataFrame) -> None:
        """Export the state reports and load both summary tables."""
        self.export_state_reports(receipts)
        self.load_summary_by_date(receipts)
        self.load_summary_total(receipts)

    def _dates(self) -> Iterator[date]:
        """Yield the run dates lazily, so the ledger is scanned only if a table already has data."""
        yield from self._business_dates if self.run_dates is None else self.run_dates

    @cached_property
    def _business_dates(self) -> list[date]:
        return collect_distinct_values(self.bank.ledger, "tran_date")
