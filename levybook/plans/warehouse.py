"""Storage layout for all levy job outputs under one root path."""

import re
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.types import StructType

from levybook.functions.money import TOTAL, total
from levybook.stages.charges import PAIRS_SCHEMA
from levybook.stages.links import LINKS_SCHEMA
from levybook.stages.receipts import DETAIL_SCHEMA, STAGED_RECEIPTS_SCHEMA
from levybook.stages.summaries import (
    STATE_REPORT_SCHEMA,
    SUMMARY_BY_DATE_SCHEMA,
    SUMMARY_TOTAL_SCHEMA,
)
from levybook.storage.csv_reports import read_reports
from levybook.storage.files import FileSystemClient
from levybook.storage.progress import ProgressLog
from levybook.storage.tables import PartitionedTable


def create_dates_df(
    spark: SparkSession, dates: Sequence[date], col_name: str
) -> DataFrame:
    """Create a single-column DataFrame of the given dates."""
    return spark.tvf.explode(lit(list(dates)).cast("array<date>")).toDF(col_name)


def report_name(day: date) -> str:
    """Return the file name of a business date's state report."""
    return f"state_report_{day}.csv"


class Warehouse:
    """The staging tables, filed tables and CSV reports under ``root``, partitioned by run date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.report_folder = f"{root}/state_reports"
        self.pairs = self._table("stage/pairs", PAIRS_SCHEMA, "cr_tran_date")
        self.links = self._table("stage/links", LINKS_SCHEMA, "run_date")
        self.receipts = self._table(
            "stage/receipts", STAGED_RECEIPTS_SCHEMA, "week_date"
        )
        self.detail = self._table("detail", DETAIL_SCHEMA, "week_date")
        self.summary_by_date = self._table(
            "summary_by_date", SUMMARY_BY_DATE_SCHEMA, "week_date"
        )
        self.summary_total = self._table(
            "summary_total", SUMMARY_TOTAL_SCHEMA, "week_date"
        )

    def _table(
        self, name: str, schema: StructType, partition_col: str
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/{name}", schema, partition_col
        )

    def report_path(self, day: date) -> str:
        """Return the path of a business date's state report."""
        return f"{self.report_folder}/{report_name(day)}"

    def state_reports(self, dates: Sequence[date]) -> DataFrame:
        """Read the state report files for the given dates."""
        paths = [self.report_path(day) for day in dates]
        return read_reports(self.spark, paths, STATE_REPORT_SCHEMA)

    def reported_days(self) -> list[date]:
        """Return the business dates that have a state report."""
        return self._days_named(self.report_folder, r"state_report_([0-9-]{10})\.csv")

    def daily_run_dates(self) -> set[date]:
        """Return the business dates for which a daily run has been started."""
        return set(self._days_named(f"{self.root}/_runs", r"([0-9-]{10})\.txt"))

    def _days_named(self, directory: str, pattern: str) -> list[date]:
        matches = map(
            re.compile(pattern).fullmatch,
            FileSystemClient(self.spark, directory).names_in(directory),
        )
        return [date.fromisoformat(match[1]) for match in matches if match]

    def progress(self, run_id: str) -> ProgressLog:
        """Return the progress log for a run."""
        return ProgressLog(self.spark, f"{self.root}/_runs/{run_id}.txt")

    def control_totals(self, dates: Sequence[date]) -> DataFrame:
        """Return each stored output's ``row_count`` and monetary ``total`` per completed date."""
        outputs = {
            "pairs": (self.pairs.read(dates), "cr_tran_date", "cr_tran_amt"),
            "links": (self.links.read(dates), "run_date", "NULL"),
            "detail": (self.detail.read(dates), "week_date", "amount"),
            "state_report": (
                self.state_reports(dates),
                "datee",
                "cumulative_amount_charged",
            ),
            "summary_by_date": (
                self.summary_by_date.read(dates),
                "week_date",
                "volume_txn",
            ),
            "summary_total": (
                self.summary_total.read(dates),
                "week_date",
                "volume_txn",
            ),
        }
        output_dfs = (
            df.select(date_col, lit(name), lit(1), expr(amount_expr).cast(TOTAL))
            for name, (df, date_col, amount_expr) in outputs.items()
        )
        zero_counts = create_dates_df(self.spark, dates, "week_date").select(
            "week_date",
            explode(lit(list(outputs))).alias("output"),
            lit(0).alias("row_count"),
            lit(None).cast(TOTAL).alias("total"),
        )
        return (
            reduce(DataFrame.union, output_dfs, zero_counts)
            .groupBy("week_date", "output")
            .agg(F.sum("row_count").alias("row_count"), total("total").alias("total"))
        )
