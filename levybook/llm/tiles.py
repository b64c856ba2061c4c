"""Pairwise comparison of bucket members in tiles of bounded size.

Each bucket is split into blocks, and a tile compares a block with itself or with another block.
Regardless of bucket size, a task holds only one tile of it at a time, and pairs are never
materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from levybook.llm.arrays import slice_by_weight, concat_ranges
from levybook.storage.scratch import materialize

TILE_KEY = ["bucket", "left_block", "right_block"]
TILE_COLUMNS = [*TILE_KEY, "on_right", "node"]
PAIRS_PER_STEP = 1 << 14


def assign_tiles(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member to its tiles, adding the `TILE_KEY` columns and an ``on_right`` flag.

    The input needs ``bucket``, ``node``, ``weight`` and a ``settled`` flag. Each pair in a bucket
    is compared in exactly one tile, except pairs of settled members, which are skipped. Each block
    has a total weight of about ``block_weight``. Only the few buckets above that weight go into the
    lookup table; every other bucket is a single tile.
    """
    bucket_stats_df = members_df.groupBy("bucket").agg(
        F.sum("weight").alias("total"),
        expr(f"ceil(sum(if(settled, 0, weight)) / {block_weight}) AS open_blocks"),
        expr(f"ceil(sum(if(settled, weight, 0)) / {block_weight}) AS settled_blocks"),
    )
    oversized_buckets_df = materialize(
        bucket_stats_df.where(col("total") > block_weight)
    )
    assigned_df = (
        members_df.join(oversized_buckets_df, "bucket", "left")
        .where("open_blocks IS DISTINCT FROM 0")
        .selectExpr(
            "*",
            "coalesce(if(settled, open_blocks + pmod(xxhash64(node), settled_blocks),"
            " pmod(xxhash64(node), open_blocks)), 0) AS block",
            "explode(sequence(0, coalesce(open_blocks + if(settled, 0, settled_blocks) - 1, 0)))"
            " AS other",
        )
    )
    return assigned_df.selectExpr(
        "least(block, other) AS left_block",
        "greatest(block, other) AS right_block",
        "block > other OR settled AS on_right",
        *(name for name in members_df.columns if name not in ("settled", "weight")),
    )


def map_tiles(
    tiles_df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, so that many small tiles share one call."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            last_tile_start = get_tile_offsets(combined)[-2]
            pending = [combined[last_tile_start:]]
            if last_tile_start:
                yield func(combined[:last_tile_start])
        yield from map(func, pending)

    sorted_df = tiles_df.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "on_right", "node"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def get_tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each tile in a batch, followed by the last tile's end offset."""
    keys = np.stack([batch[name].to_numpy() for name in TILE_KEY])
    return np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])


def iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs in a `map_tiles` batch, thousands at a time."""
    offsets = get_tile_offsets(batch)
    sizes = np.diff(offsets)
    on_right = np.asarray(batch["on_right"])
    indices = np.arange(batch.num_rows)
    ends = np.repeat(offsets[1:], sizes)
    right_counts = np.repeat(np.add.reduceat(on_right, offsets[:-1]), sizes)
    is_diagonal = batch["left_block"].to_numpy() == batch["right_block"].to_numpy()
    pair_counts = np.where(
        on_right, 0, np.where(is_diagonal, ends - indices - 1, right_counts)
    )
    for row_slice in slice_by_weight(pair_counts, PAIRS_PER_STEP):
        counts = pair_counts[row_slice]
        yield np.repeat(indices[row_slice], counts), concat_ranges(
            ends[row_slice] - counts, counts
        )
