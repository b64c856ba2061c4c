"""Restatement of all filed outputs as a new, atomically published version."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from levybook.functions.money import TOTAL, sum_or_zero
from levybook.operators.joins import union_by_name
from levybook.plans.loads import BatchLoader
from levybook.plans.warehouse import Warehouse
from levybook.sources.bank import Bank
from levybook.storage.files import FileSystemClient

LINE_KEY = ["week_date", "report", "line"]

STEPS: dict[str, Callable[[BatchLoader], object]] = {
    "detail": lambda loader: loader.load_detail(
        loader.stage_receipts(loader.receipts_from_sources()), staged=True
    ),
    "state_reports": lambda loader: loader.export_state_reports(
        loader.staged_receipts()
    ),
    "summary_by_date": lambda loader: loader.load_summary_by_date(
        loader.staged_receipts()
    ),
    "summary_total": lambda loader: loader.load_summary_total(loader.staged_receipts()),
}


class VersionedFilingStore:
    """Versioned snapshots of the detail, state reports and summaries for all dates, under ``root``.

    The ``current`` pointer file identifies the version that readers see. It is updated atomically
    once the next version is complete. Published versions are immutable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = FileSystemClient(spark, root)
        self._pointer = f"{root}/current"

    def latest(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return (
            int(self._files.read_text(self._pointer))
            if self._files.exists(self._pointer)
            else 0
        )

    def version(self, version_number: int | None = None) -> Warehouse:
        """Return the warehouse for a published version, defaulting to the current one."""
        latest = self.latest()
        version_number = latest if version_number is None else version_number
        if not 1 <= version_number <= latest:
            raise LookupError(
                f"Version {version_number} is not published in {self.root}"
            )
        return self._warehouse(version_number)

    def publish(self, bank: Bank, stop_after: str | None = None) -> int:
        """Publish the next version, resuming if interrupted; return the current version number."""
        if stop_after is not None and stop_after not in STEPS:
            raise ValueError(f"stop_after must be one of {', '.join(STEPS)}")
        bank.check_schemas()
        next_version = self.latest() + 1
        loader = BatchLoader(bank, self._warehouse(next_version))
        progress = loader.warehouse.progress("publication")
        for name, step in STEPS.items():
            if name not in progress.done:
                step(loader)
                progress.mark(name)
            if name == stop_after:
                return next_version - 1
        self._files.write_text(self._pointer, str(next_version))
        return next_version

    def figures(self, version_number: int | None = None) -> DataFrame:
        """Return the levy ``figure`` per ``line`` of a version's state reports and total summary."""
        warehouse = self.version(version_number)
        state_figures = warehouse.state_reports(warehouse.reported_days()).selectExpr(
            "datee", "'state_report'", "state", "cumulative_amount_charged"
        )
        summary_figures = warehouse.summary_total.read().selectExpr(
            "week_date", "'summary_total'", "category", "volume_txn"
        )
        return summary_figures.union(state_figures).toDF(*LINE_KEY, "figure")

    def _warehouse(self, version_number: int) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/version-{version_number}")


def list_adjustments(
    filed: DataFrame, restated: DataFrame, **other_versions: DataFrame
) -> DataFrame:
    """Compare `VersionedFilingStore.figures` outputs by line and compute the ``adjustment``.

    Each version becomes a column, with 0 for missing lines.
    """
    figures_by_version = {"filed": filed, **other_versions, "restated": restated}
    return (
        union_by_name(
            *(
                df.withColumnRenamed("figure", name)
                for name, df in figures_by_version.items()
            )
        )
        .groupBy(*LINE_KEY)
        .agg(*(sum_or_zero(name).alias(name) for name in figures_by_version))
        .withColumn("adjustment", expr("restated - filed").cast(TOTAL))
    )
