"""Append-only tables for streaming jobs. Each batch reads only the keys it touches."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import BooleanType, IntegerType, StructType

from levybook.operators.joins import (
    collect_distinct_values,
    build_lookup_table,
    union_by_name,
    semi_join,
)
from levybook.sources.schemas import LONG, columns
from levybook.storage.tables import PartitionedTable

NUM_BUCKETS = 4096

# Compact a daily partition once this many batches have appended files to it.
LOADS_PER_DAY = 24


def _hash_bucket(column: str) -> Column:
    return pmod(F.hash(column), NUM_BUCKETS)


class BatchKeys:
    """A batch's values for one key column and their hash buckets (at most `NUM_BUCKETS`)."""

    def __init__(self, rows: DataFrame, column: str):
        self.values = rows.select(col(column).alias("key"))
        self.buckets = collect_distinct_values(self.values, _hash_bucket("key"))


class AppendOnlyTable(PartitionedTable):
    """An append-only table partitioned by ``day``. Duplicates, including replayed batches, are kept.

    Files are sorted by the hash bucket of ``key``, so lookups can skip other buckets using
    Parquet statistics and page indexes.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str, key: str
    ):
        super().__init__(
            spark, path, StructType([*schema, *columns(bucket=IntegerType())]), day
        )
        self.key = key

    def record(self, rows: DataFrame, days: Collection[date]) -> None:
        """Append ``rows``, which must fall within ``days``, and compact those partitions if due."""
        if days:
            self.append(rows.withColumn("bucket", _hash_bucket(self.key)))
            self.compact(days, LOADS_PER_DAY)

    def recall(self, keys: BatchKeys, days: Collection[date]) -> DataFrame:
        """Return the rows matching ``keys`` in the given daily partitions."""
        self.recover()
        bucket_list = ", ".join(map(str, keys.buckets)) or "NULL"
        candidates_df = (
            self.read(days).where(f"bucket IN ({bucket_list})").drop("bucket")
        )
        return semi_join(candidates_df, keys.values.toDF(self.key), [self.key])

    def _laid_out(self, rows: DataFrame, grouped: bool) -> DataFrame:
        return (
            super()
            ._laid_out(rows, grouped)
            .sortWithinPartitions(self.partition, "bucket")
        )

    def _writer(self, rows: DataFrame, grouped: bool = False) -> DataFrameWriter:
        return (
            super()._writer(rows, grouped).option("parquet.page.row.count.limit", 1000)
        )


class ChangeLog(AppendOnlyTable):
    """A merge-on-read table where an upsert appends a new version of each changed ``group``.

    Reads return the latest version of each group, and compaction drops older versions. The group
    columns must include the day and key columns and must not contain nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str,
        key: str,
        group: Sequence[str] = (),
    ):
        versioned_schema = StructType(
            [*schema, *columns(version=LONG, removed=BooleanType())]
        )
        super().__init__(spark, path, versioned_schema, day, key)
        self.group = list(group or (day, key))
        self._columns = schema.names

    def put(
        self, rows: DataFrame, days: Collection[date], stale: DataFrame | None = None
    ) -> None:
        """Upsert the groups in ``rows`` and delete any other groups in ``stale`` via tombstones."""
        version_path = f"{self.path}/_version"
        version = (
            int(self._files.read_text(version_path)) + 1
            if self._files.exists(version_path)
            else 0
        )
        self._files.write_text(version_path, str(version))
        rows = rows.withColumn("removed", lit(False))
        if stale is not None:
            rows = union_by_name(
                rows, stale.select(*self.group, lit(True).alias("removed"))
            )
        self.record(rows.withColumn("version", lit(version)), days)

    def current(self) -> DataFrame:
        """Return the current rows of every group."""
        return self._worth_keeping(self.read()).select(self._columns)

    def recall(self, keys: BatchKeys, days: Collection[date]) -> DataFrame:
        return self._worth_keeping(super().recall(keys, days)).select(self._columns)

    def _worth_keeping(self, rows: DataFrame) -> DataFrame:
        latest_df = build_lookup_table(
            rows, self.group, F.max("version").alias("version")
        )
        return rows.where("NOT removed").join(
            latest_df, [*self.group, "version"], "left_semi"
        )
