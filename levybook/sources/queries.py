"""Source validation queries over a directory of source extracts."""

from pyspark.sql import DataFrame, SparkSession

from levybook.sources.bank import Bank
from levybook.sources.validation import validate_sources
from levybook.storage.scratch import generate_scratch_path


def source_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all sources, quarantine invalid rows under ``output_dir`` and return the counts."""
    quarantine_dir = output_dir or generate_scratch_path(spark, "quarantine")
    return validate_sources(Bank.from_parquet(spark, data_dir), quarantine_dir)
