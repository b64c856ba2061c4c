"""Partitioned Parquet tables that support idempotent loads."""

import json
import posixpath
import secrets
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from levybook.operators.joins import collect_distinct_values, null_safe_anti_join
from levybook.storage.files import FileSystemClient, ManagedDirectory, drafts_in
from levybook.storage.scratch import WorkingTable

PartitionValue = date | int | str | None

ATTEMPT_ID_CONF_KEY = "mapreduce.job.application.attempt.id"

# Spark's partition name for rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Commit(NamedTuple):
    """A committed overwrite: its staging directory and the partitions it writes or truncates."""

    drafts: str
    loaded: list[str]
    emptied: list[str]


class PartitionedTable:
    """A Parquet table partitioned by a date or bucket column.

    Supports one writer at a time. An overwrite is fully staged and recorded in the ``_commit``
    file before any existing row is modified. If it is interrupted after that, `read` serves the
    affected partitions from the staging directory, and the next write completes the commit.
    Between writes, any Spark job can read the table with ``spark.read.parquet(path)``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition_column
        self._files = FileSystemClient(spark, path)
        self._commit_file = f"{self.path}/_commit"

    def partitions(self) -> set[str]:
        """Return the existing partition values as strings."""
        commit = self._unfinished()
        return self._values_in(self.path).union(commit.loaded if commit else ())

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        commit = self._unfinished()
        if partitions is None and not commit and self._files.exists(self.path):
            return self._scan(self.path, [self.path])
        selected = (
            self.partitions() if partitions is None else self._stored_among(partitions)
        )
        values_by_root = {self.path: selected}
        if commit:
            staging_path = f"{self.path}/{commit.drafts}"
            staged = selected & self._values_in(staging_path)
            values_by_root = {
                self.path: selected.difference(staged, commit.emptied),
                staging_path: staged,
            }
        dfs = [
            self._scan_values(root, values)
            for root, values in values_by_root.items()
            if values
        ]
        return reduce(DataFrame.union, dfs) if dfs else self._no_rows()

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates.

        A Spark job commits everything in its attempt's staging directory. A unique attempt ID
        keeps it from committing files left behind by an earlier load that was killed.
        """
        self.recover()
        writer = self._writer(df).option(ATTEMPT_ID_CONF_KEY, secrets.randbits(31))
        writer.mode("append").parquet(self.path)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue] = (),
        grouped: bool = False,
    ) -> None:
        """Atomically overwrite the partitions in ``df`` and truncate any others in ``partitions``.

        Set ``grouped`` to skip the shuffle when ``df`` is already clustered by the partition
        column, e.g. when it was read from another partitioned table.
        """
        if not self._files.exists(self.path):
            with drafts_in(self.spark, posixpath.dirname(self.path) or ".") as staging:
                self._writer(df, grouped).parquet(staging.path)
                staging.publish(staging.path, self.path)
            return
        staging = ManagedDirectory(self.spark, self.path, "_drafts")
        try:
            self._writer(df, grouped).parquet(staging.path)
            self.recover()
            staged = self._values_in(staging.path)
            to_truncate = self._stored_among(partitions) - staged
        except BaseException:
            staging.discard()
            raise
        commit = Commit(
            posixpath.basename(staging.path), sorted(staged), sorted(to_truncate)
        )
        self._files.write_text(self._commit_file, json.dumps(commit._asdict()))
        self._finish(commit)
        staging.discard()

    def recover(self) -> None:
        """Complete an interrupted commit, if any. Its staging directory is not deleted."""
        if commit := self._unfinished():
            self._finish(commit)

    def insert_new(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        partitions: Iterable[PartitionValue] | None = None,
    ) -> None:
        """Deduplicate ``df`` by key and append rows with new keys, without rewriting any data.

        If ``partitions`` is given, it must cover every row of ``df``. Keys must be non-null, and
        rows that share a key must be exact duplicates.
        """
        self.recover()
        deduped_df = df.selectExpr(*self.schema.names).dropDuplicates(list(key_columns))
        self.append(
            deduped_df.join(self.read(partitions), list(key_columns), "left_anti")
        )

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        partitions: Iterable[PartitionValue] | None = None,
    ) -> None:
        """Insert new rows and update changed ones, rewriting only the affected partitions.

        Keys must be unique in ``df`` and must determine the partition. If ``partitions`` is given,
        it must cover every row of ``df``.
        """
        existing = (
            self.partitions() if partitions is None else self._stored_among(partitions)
        )
        if not existing:
            self.replace(df)
            return
        with WorkingTable() as scratch:
            changes_df = scratch.store(
                null_safe_anti_join(df, self.read(existing), self.schema.names)
            )
            self.recover()
            if affected := collect_distinct_values(changes_df, self.partition):
                unchanged_df = null_safe_anti_join(
                    self.read(affected), changes_df, key_columns
                )
                self.replace(unchanged_df.unionByName(changes_df), affected)

    def compact(
        self, partitions: Iterable[PartitionValue] | None = None, max_loads: int = 1
    ) -> None:
        """Compact the partitions that contain files from more than ``max_loads`` loads."""

        def count_loads(value: str) -> int:
            # Spark names output files part-<task>-<UUID of the write job>...
            file_names = self._files.names_in(self._folder(self.path, value), "part-")
            return len({name.split("-")[2] for name in file_names})

        existing = (
            self.partitions() if partitions is None else self._stored_among(partitions)
        )
        if to_compact := [
            value for value in existing if count_loads(value) > max_loads
        ]:
            self.replace(self._worth_keeping(self.read(to_compact)), to_compact)

    def _worth_keeping(self, df: DataFrame) -> DataFrame:
        return df

    def _unfinished(self) -> Commit | None:
        text = self._files.exists(self._commit_file) and self._files.read_text(
            self._commit_file
        )
        return Commit(**json.loads(text)) if text else None

    def _finish(self, commit: Commit) -> None:
        """Apply a recorded commit to the table. Safe to interrupt at any point and retry."""
        staging_path = f"{self.path}/{commit.drafts}"
        staged = self._values_in(staging_path)
        existing = self._values_in(self.path)
        for value in staged - existing:
            self._files.publish(
                self._folder(staging_path, value), self._folder(self.path, value)
            )
        if staged & existing:
            staged_df = self._scan_values(staging_path, staged & existing)
            writer = self._writer(staged_df, grouped=True).mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        for value in commit.emptied:
            empty_df = self._no_rows().drop(self.partition)
            empty_df.write.mode("overwrite").parquet(self._folder(self.path, value))
        self._files.write_text(self._commit_file, "")

    def _values_in(self, root: str) -> set[str]:
        prefix = f"{self.partition}="
        return {
            name.removeprefix(prefix) for name in self._files.names_in(root, prefix)
        }

    def _stored_among(self, partitions: Iterable[PartitionValue]) -> set[str]:
        existing = self.partitions()
        return existing and existing & {
            NULL_PARTITION if v is None else str(v) for v in partitions
        }

    def _folder(self, root: str, value: str) -> str:
        return f"{root}/{self.partition}={value}"

    def _scan_values(self, root: str, partitions: Iterable[str]) -> DataFrame:
        return self._scan(
            root, [self._folder(root, value) for value in sorted(partitions)]
        )

    def _scan(self, root: str, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def _no_rows(self) -> DataFrame:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_columns).limit(0)

    def _writer(self, df: DataFrame, grouped: bool = False) -> DataFrameWriter:
        typed_df = df.selectExpr(*self.schema.names).to(self.schema)
        return self._laid_out(typed_df, grouped).write.partitionBy(self.partition)

    def _laid_out(self, df: DataFrame, grouped: bool) -> DataFrame:
        """Unless ``grouped``, merge small partitions and split skewed ones for even file sizes."""
        return df if grouped else df.hint("rebalance", self.partition)
