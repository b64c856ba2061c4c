"""Materialize intermediate results in the checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from levybook.storage.files import ManagedDirectory

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="levybook-")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return _get_local_temp_dir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
    )


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, for a job with no output location."""
    return ManagedDirectory(spark, get_checkpoint_dir(spark), f"levybook-{label}").path


def _write_scratch_table(
    df: DataFrame, spark: SparkSession
) -> tuple[ManagedDirectory, DataFrame]:
    scratch_dir = ManagedDirectory(spark, get_checkpoint_dir(spark), "levybook-scratch")
    df.write.parquet(scratch_dir.path)
    scratch_dir.discard_at_exit()
    return scratch_dir, spark.read.schema(df.schema).parquet(scratch_dir.path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table that lasts until the application exits, and read it back.

    This truncates the lineage and gives the planner accurate size statistics, so a later join
    broadcasts the result only if it really is small.
    """
    return _write_scratch_table(df, df.sparkSession)[1]


def materialize_union(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Materialize the union of any number of DataFrames, computing them sequentially."""
    scratch_dir = ManagedDirectory(spark, get_checkpoint_dir(spark), "levybook-scratch")
    empty_df = spark.range(0).select(lit(None).cast(f"struct<{schema}>").alias("row"))
    empty_df.select("row.*").write.parquet(scratch_dir.path)
    scratch_dir.discard_at_exit()
    for df in dfs:
        df.write.mode("append").parquet(scratch_dir.path)
    return spark.read.schema(schema).parquet(scratch_dir.path)


class WorkingTable:
    """A scratch table that retains only the latest version of an intermediate result.

    When used as a context manager, it also drops the latest version on exit.
    """

    def __init__(self) -> None:
        self._folder: ManagedDirectory | None = None

    def store(self, df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
        """Materialize the next version, which may be derived from the current one.

        The result is read back with ``spark``, which defaults to the session of ``df``.
        """
        scratch_dir, materialized_df = _write_scratch_table(
            df, spark or df.sparkSession
        )
        self.drop()
        self._folder = scratch_dir
        return materialized_df

    def drop(self) -> None:
        """Delete the current version's files."""
        if self._folder is not None:
            self._folder.discard()
            self._folder = None

    def __enter__(self) -> "WorkingTable":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop()
