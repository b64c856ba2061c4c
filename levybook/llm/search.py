"""Exact top-k search by integer inner product over a sharded, impact-ordered index."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, row_number, size, xxhash64

from levybook.llm.arrays import iter_finite_vectors
from levybook.llm.impact_index import Hits, Shard, build_shard
from levybook.storage.scratch import WorkingTable, materialize, materialize_union

HITS_SCHEMA = "query_id long, vec_id long, score long"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

# Maximum number of vector components per shard, and approximate number per query block.
SHARD_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 21


def _quantise_vectors(
    batch: pa.RecordBatch, scale: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and quantised vectors of an (id, vector) batch, grouped by dimension."""
    ids = batch.column(0).to_numpy()
    for positions, matrix in iter_finite_vectors(batch.column(1)):
        with np.errstate(over="ignore"):
            quantised = np.floor(scale * matrix)
        is_finite = np.isfinite(quantised).all(axis=1)
        yield ids[positions[is_finite]], quantised[is_finite]


class ImpactIndex:
    """An index of ``embedding`` by ``vec_id``, with each component x quantised to floor(scale * x).

    Each partition is indexed locally without a shuffle, and ``shards`` is materialized to the
    shared directory. Rows with a null id are skipped, as are vectors that are null, empty or
    contain a null or non-finite component. Rows are not deduplicated.
    """

    def __init__(self, vectors: DataFrame, scale: float = 256):
        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, quantised in _quantise_vectors(batch, scale):
                    shard_size = max(1, SHARD_COMPONENTS // quantised.shape[1])
                    for i in range(0, len(ids), shard_size):
                        shard = build_shard(
                            ids[i : i + shard_size], quantised[i : i + shard_size]
                        )
                        yield pa.record_batch(
                            {"dimensions": [quantised.shape[1]], "shard": [shard]}
                        )

        df = vectors.select(col("vec_id").cast("long"), "embedding").dropna()
        self.scale = scale
        self.shards = materialize(
            df.mapInArrow(build_shards, "dimensions long, shard binary")
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int = 5,
        skip_own_id: bool = False,
        block_components: int = BLOCK_COMPONENTS,
    ) -> DataFrame:
        """Find the top ``k`` inner products per ``query_id``, breaking ties by smallest ``vec_id``.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, with fewer than ``k`` rows
        if there are too few vectors. Each query ``embedding`` is quantised and validated like the
        indexed vectors, and compared with those of the same dimension. ``skip_own_id`` excludes
        matches on the query's own id. Queries are deduplicated, and different vectors with the same
        id share one ranking. Scores are clamped to the range of a long.

        Queries are broadcast in blocks of about ``block_components`` values. For each block, every
        task searches its shards and emits only its local top ``k`` per query.
        """
        if k < 1:
            raise ValueError("k must be positive")
        spark = queries_df.sparkSession
        distinct_df = (
            queries_df.select(col("query_id").cast("long"), "embedding")
            .dropna()
            .distinct()
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")

        def search_blocks(df: DataFrame) -> Iterator[DataFrame]:
            total_components = df.agg(F.sum(size("embedding") + 2 * k)).first()[0] or 0
            num_blocks = math.ceil(total_components / block_components)
            for block_id in range(num_blocks):
                block_df = df.where(pmod(xxhash64("query_id"), num_blocks) == block_id)
                query_broadcast = spark.sparkContext.broadcast(
                    block_df.toArrow().combine_chunks()
                )
                search_task = _make_search_task(
                    query_broadcast, self.scale, k, skip_own_id
                )
                hits_df = self.shards.mapInArrow(search_task, HITS_SCHEMA)
                ranked_df = hits_df.withColumn("rank", row_number().over(rank_window))
                yield ranked_df.where(col("rank") <= k)
                query_broadcast.destroy()

        with WorkingTable() as table:
            return materialize_union(
                spark, search_blocks(table.store(distinct_df)), RESULT_SCHEMA
            )


def _make_search_task(
    query_broadcast: Broadcast, scale: float, k: int, skip_own_id: bool
) -> Callable:
    """Build the search task for a query block. Hits carry across shards for early termination."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [
            (query_id, query)
            for batch in query_broadcast.value.to_batches()
            for ids, quantised in _quantise_vectors(batch, scale)
            for query_id, query in zip(ids.tolist(), quantised, strict=True)
        ]
        top_hits = [Hits.none()] * len(queries)
        for batch in batches:
            for dimensions, shard_bytes in zip(
                batch["dimensions"].to_pylist(), batch["shard"]
            ):
                shard = Shard(shard_bytes.as_py())
                for i, (query_id, query) in enumerate(queries):
                    if len(query) == dimensions:
                        excluded_id = query_id if skip_own_id else None
                        top_hits[i] = shard.search(query, k, top_hits[i], excluded_id)
        if queries:
            counts = [len(hits.ids) for hits in top_hits]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(
                        [query_id for query_id, _ in queries], counts
                    ),
                    "vec_id": np.concatenate([hits.ids for hits in top_hits]),
                    "score": np.concatenate([hits.scores for hits in top_hits]),
                }
            )

    return search_partition
