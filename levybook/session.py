"""Spark sessions for the levy jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only: the jobs are correct in any session and never modify its configuration.
SPARK_CONF = {
    # Ledgers are skewed towards a few accounts. Splitting those partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark measures skew in compressed bytes, and the rows of a hot key compress far better.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Ledger keys compress so well that the default 1 MB minimum partition would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming state is unbounded so that arbitrarily late duplicates are caught; store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The jobs run the same query plans for every date, so reuse the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``spark-submit`` and ``settings``."""
    builder = SparkSession.builder.appName("levybook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONF, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark job concurrently for a few items; return the results or raise the first error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
