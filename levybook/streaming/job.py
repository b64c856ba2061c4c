"""Source, checkpoint and table handling shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from levybook.sources.bank import Bank, source_path
from levybook.sources.schemas import SOURCE_SCHEMAS, enforce_schema
from levybook.storage.files import FileSystemClient
from levybook.storage.scratch import WorkingTable
from levybook.storage.tables import PartitionedTable
from levybook.streaming.tables import ChangeLog, AppendOnlyTable

FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    data_dir: str,
    source: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read ``<data_dir>/<source>.parquet`` as a file stream with the source's schema.

    Existing data is validated against the schema first, since a missing column would read as null.
    """
    path = source_path(data_dir, source)
    fs = FileSystemClient(spark, path)
    if fs.any_name_in(path):
        enforce_schema(spark.read.parquet(path), source)
    if fs.is_file(path):
        # Spark can stream a single file only if its path is a glob pattern.
        path = source_path(data_dir, f"{{{source}}}")
    reader = spark.readStream.schema(SOURCE_SCHEMAS[source])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


class StreamJob(ABC):
    """Base class for jobs that read `sources` as streams and store their tables under ``root``.

    All other sources are read from ``bank`` as static DataFrames.
    """

    sources: tuple[str, ...]
    output_mode = "append"

    def __init__(self, bank: Bank, root: str):
        self.bank = bank
        self.root = root

    @abstractmethod
    def select(self, streaming_bank: Bank) -> DataFrame:
        """Select the job's input rows from a bank whose `sources` are streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of selected rows. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(self, every: str | None = None, **streams: DataFrame) -> StreamingQuery:
        """Run from the checkpoint, at a trigger interval such as '5 minutes' or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.select(self.bank.replacing(**streams))
            .writeStream.foreachBatch(self._apply_stored)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def follow(
        self,
        data_dir: str,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Call `start` with file streams over the source extracts in ``data_dir``."""
        streams = {
            source: read_stream(self.bank.spark, data_dir, source, files_per_batch)
            for source in self.sources
        }
        return self.start(every, **streams)

    def catch_up(
        self, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process files added to ``data_dir`` since the last checkpoint and return `result`."""
        self.follow(data_dir, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _apply_stored(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize a batch; apply it in the bank's session, where Spark can split hot keys."""
        with WorkingTable() as scratch:
            self.apply(scratch.store(batch_df, self.bank.spark), batch_id)

    def _table(
        self, name: str, schema: StructType, partition_column: str
    ) -> PartitionedTable:
        return PartitionedTable(
            self.bank.spark, f"{self.root}/{name}", schema, partition_column
        )

    def _journal(
        self, name: str, schema: StructType, partition_column: str, key_column: str
    ) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.bank.spark, f"{self.root}/{name}", schema, partition_column, key_column
        )

    def _change_log(
        self,
        name: str,
        schema: StructType,
        partition_column: str,
        key_column: str,
        group_columns: Sequence[str] = (),
    ) -> ChangeLog:
        return ChangeLog(
            self.bank.spark,
            f"{self.root}/{name}",
            schema,
            partition_column,
            key_column,
            group_columns,
        )
