"""Read and write aggregated reports as single CSV files with a header and RFC 4180 quoting."""

import posixpath
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from levybook.storage.files import ManagedDirectory, drafts_in

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _publish_single_file(
    staging: ManagedDirectory, source_dir: str, target_path: str
) -> None:
    (part_file,) = staging.names_in(source_dir, "part-")
    staging.publish(f"{source_dir}/{part_file}", target_path)


def write_report(report_df: DataFrame, path: str, sort_columns: Sequence[str]) -> None:
    """Write an aggregated report to one CSV file at ``path``. An empty report is header-only."""
    with drafts_in(report_df.sparkSession, posixpath.dirname(path) or ".") as staging:
        sorted_df = report_df.repartition(1).sortWithinPartitions(*sort_columns)
        sorted_df.write.options(**CSV_OPTIONS).csv(staging.path)
        _publish_single_file(staging, staging.path, path)


def write_dated_reports(
    reports_df: DataFrame,
    date_column: str,
    output_dir: str,
    file_name_fn: Callable[[date], str],
    sort_columns: Sequence[str],
) -> list[date]:
    """Write one CSV file per date with rows, in a single Spark job, and return those dates."""
    prefix = "report_day="
    with drafts_in(reports_df.sparkSession, output_dir) as staging:
        daily_df = reports_df.withColumn("report_day", col(date_column)).repartition(
            "report_day"
        )
        writer = daily_df.sortWithinPartitions("report_day", *sort_columns).write
        writer.options(**CSV_OPTIONS).partitionBy("report_day").csv(staging.path)
        report_dates = [
            date.fromisoformat(name.removeprefix(prefix))
            for name in staging.names_in(staging.path, prefix)
        ]
        for day in report_dates:
            _publish_single_file(
                staging,
                f"{staging.path}/{prefix}{day}",
                f"{output_dir}/{file_name_fn(day)}",
            )
    return report_dates


def read_reports(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV report files, failing on any malformed record."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(list(paths))
