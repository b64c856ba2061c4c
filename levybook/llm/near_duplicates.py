"""Near-duplicate detection using SetSketch LSH banding, verified on the full shingle sets.

1. Sketch every text in one pass. All texts with identical shingle sets collapse into one node.
2. Assign nodes with a matching band of registers to the same bucket.
3. Compare each node with the pivot (minimum node) of each of its buckets. This connects a group of
   near-duplicates at a cost linear in its size.
4. In buckets that still span multiple clusters, compare all cross-cluster pairs in tiles.

Each comparison first estimates similarity from the sketches, and text is joined only to nodes in a
candidate pair. Tiles return only the edges that merge clusters, not every matching pair.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from levybook.llm.arrays import (
    Ragged,
    binary_to_matrix,
    label_components,
    matrix_to_binary,
    mix64,
    lengths_to_offsets,
)
from levybook.llm.classes import relabel_by_component, assign_component_ids
from levybook.llm.setsketch import REGISTER_TYPE, JointEvidence, sketch_sets
from levybook.llm.text import build_shingle_sets, split_batches, iter_text_slices
from levybook.llm.tiles import TILE_COLUMNS, assign_tiles, map_tiles, iter_tile_pairs
from levybook.operators.components import connected_components
from levybook.operators.joins import build_lookup_table
from levybook.storage.scratch import WorkingTable

# Approximate number of shingles per tile block, and the fixed overhead counted for each node.
BLOCK_SHINGLES = 1 << 20
NODE_SHINGLES = 1 << 10

# Sentinel band for tiles whose pairs are compared regardless of which bands match.
ANY_BAND = -1

# Sentinel cluster id used during screening for all members already in a candidate pair.
WANTED = -1


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``threshold``. For a pair exactly at the threshold, banding and the sketch estimate each
    have a false negative rate of about ``miss_rate``. Wider bands reduce random collisions, but
    more bands are needed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    band_width: int = 6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if min(self.shingle_words, self.band_width) < 1:
            raise ValueError("shingle_words and band_width must be positive")

    @property
    def bands(self) -> int:
        """The minimum number of bands needed to achieve ``miss_rate``."""
        band_miss_rate = 1 - self.threshold**self.band_width
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its shingle set's size, 128-bit fingerprint and registers."""
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
            fingerprints = np.stack(
                [
                    shingle_sets.sums(shingle_sets.values),
                    shingle_sets.sums(mix64(shingle_sets.values)),
                ],
                axis=1,
            )
            registers = sketch_sets(shingle_sets, self.bands * self.band_width)
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(shingle_sets.lengths()))
                .append_column("fingerprint", matrix_to_binary(fingerprints))
                .append_column("registers", matrix_to_binary(registers))
            )

    def plausible_pairs(
        self, tiles: pa.RecordBatch, cluster_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cross-cluster pairs that pass the sketch filter, each in its first matching band.

        The caller may merge ``cluster_ids`` in place between iterations to skip later comparisons.
        """
        sketches = binary_to_matrix(tiles["registers"], REGISTER_TYPE)
        sizes = tiles["n_shingles"].to_numpy()
        bands = tiles["band"].to_numpy()
        for left, right in iter_tile_pairs(tiles):
            is_cross_cluster = cluster_ids[left] != cluster_ids[right]
            left = left[is_cross_cluster]
            right = right[is_cross_cluster]
            evidence = JointEvidence.of(
                sketches[left], sketches[right], sizes[left], sizes[right]
            )
            is_candidate = evidence.allows(self.threshold, self.miss_rate)
            left = left[is_candidate]
            right = right[is_candidate]
            register_matches = (sketches[left] == sketches[right]).reshape(
                -1, self.bands, self.band_width
            )
            should_emit = (bands[left] == ANY_BAND) | (
                bands[left] == register_matches.all(axis=2).argmax(axis=1)
            )
            yield left[should_emit], right[should_emit]

    def screen(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Return the members that belong to a candidate pair within their tile."""
        cluster_ids = np.unique(tiles["label"].to_numpy(), return_inverse=True)[1]
        for left, right in self.plausible_pairs(tiles, cluster_ids):
            cluster_ids[left] = cluster_ids[right] = WANTED
        return tiles.select([*TILE_COLUMNS, "band", "label"]).filter(
            cluster_ids == WANTED
        )

    def verify(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Verify candidate pairs on their full shingle sets; return one edge per cluster merge."""
        shingle_sets = []
        for row_slice in iter_text_slices(tiles["text"]):
            slice_sets = build_shingle_sets(
                tiles["text"][row_slice], self.shingle_words
            )
            shingle_sets.extend(map(slice_sets.row, range(len(slice_sets))))
        labels, cluster_ids = np.unique(tiles["label"].to_numpy(), return_inverse=True)
        roots = np.arange(len(labels))
        for left, right in self.plausible_pairs(tiles, cluster_ids):
            is_match = np.zeros(len(left), bool)
            for start, stop in pairwise(
                np.flatnonzero(np.diff(left, prepend=-1, append=-1))
            ):
                candidate_sets = [
                    shingle_sets[index] for index in right[start:stop].tolist()
                ]
                is_match[start:stop] = self._are_similar(
                    shingle_sets[left[start]], candidate_sets
                )
            components = label_components(
                len(labels), cluster_ids[left[is_match]], cluster_ids[right[is_match]]
            )
            roots, cluster_ids[:] = components[roots], components[cluster_ids]
        edges = pa.record_batch({"src": labels, "dst": labels[roots]})
        return edges.filter(labels != labels[roots])

    def _are_similar(
        self, query_set: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the candidates that meet the Jaccard threshold with ``query_set``.

        The sets must be sorted. The comparison uses exact integer arithmetic.
        """
        candidates = Ragged(
            np.concatenate(candidate_sets),
            lengths_to_offsets(np.array(list(map(len, candidate_sets)))),
        )
        overlap = candidates.sums(
            query_set.take(np.searchsorted(query_set, candidates.values), mode="clip")
            == candidates.values
        )
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * threshold.denominator
            >= (len(query_set) + candidates.lengths() - overlap) * threshold.numerator
        )


DEFAULT_SIMILARITY = Similarity()


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    The full ``text`` is split into words on ASCII whitespace, with A-Z lowercased, and shingles are
    compared by 64-bit hash. ``component_id`` is the minimum id in the connected component, and
    ``kept`` is true if it equals the row's own id.

    Rows with no words or a null id match nothing and are kept. Rows that share an id are each
    evaluated on their own text, and duplicate rows are preserved in the result.
    """
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    sketched = texts.mapInArrow(
        similarity.sketch,
        "doc_id long, text_hash long, n_shingles long, fingerprint binary, registers binary",
    )
    with WorkingTable() as sketch_table, WorkingTable() as bucket_table, WorkingTable() as candidate_table:
        sketches = sketch_table.store(
            sketched.withColumn("row", monotonically_increasing_id())
        )
        is_eligible = expr("n_shingles > 0 AND doc_id IS NOT NULL")
        members = bucket_table.store(
            _find_shared_buckets(sketches.where(is_eligible), similarity)
        )
        candidates = candidate_table.store(_with_texts(sketches, members, texts))
        pivot_components = _find_verified_components(
            _build_pivot_buckets(members), candidates, similarity
        )
        with WorkingTable() as label_table:
            large_buckets = members.where("members > 2").withColumn(
                "label", col("node")
            )
            multi_label_buckets = _find_multi_label_buckets(
                label_table.store(relabel_by_component(large_buckets, pivot_components))
            )
            pairwise_components = _find_verified_components(
                multi_label_buckets, candidates, similarity
            )

        nodes = build_lookup_table(
            sketches.where(is_eligible), ["fingerprint"], F.min("row").alias("label")
        )
        keyed_sketches = sketches.withColumn(
            "fingerprint", when(is_eligible, col("fingerprint"))
        )
        labels = keyed_sketches.join(nodes, "fingerprint", "left")
        labels = labels.select("doc_id", "text_hash", "n_shingles", "label")
        return assign_component_ids(
            relabel_by_component(
                relabel_by_component(labels, pivot_components), pairwise_components
            ),
            "doc_id",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the original rows kept by `cluster_near_duplicates`, deduplicated by id and text."""
    join_key = struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("text_hash")
    )
    duplicates = cluster_near_duplicates(docs, similarity).where("NOT kept")
    duplicate_keys = duplicates.select(
        struct(col("doc_id").alias("id"), "text_hash").alias("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    keyed_docs = docs.select(
        join_key.alias("key"), struct("*").alias("row")
    ).withColumn("repeat", row_number)
    return (
        keyed_docs.where("repeat = 1")
        .join(duplicate_keys, "key", "left_anti")
        .select("row.*")
    )


def _find_shared_buckets(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, with the minimum node as ``pivot``."""
    band_bytes = similarity.band_width * np.dtype(REGISTER_TYPE).itemsize
    nodes = rows.groupBy("fingerprint", "n_shingles", "registers").agg(
        F.min("row").alias("node")
    )
    banded = nodes.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    )
    members = banded.selectExpr(
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "band",
        "node",
        f"n_shingles + {NODE_SHINGLES} AS weight",
    )
    bucket_stats = build_lookup_table(
        members, ["bucket"], count("*").alias("members"), F.min("node").alias("pivot")
    )
    return members.join(bucket_stats.where("members > 1"), "bucket")


def _with_texts(rows: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the sketch and text of each node in a shared bucket.

    This is the only step that shuffles the full corpus.
    """
    candidates = rows.withColumnRenamed("row", "node").join(
        members.select("node").distinct(), "node"
    )
    join_keys = ["doc_id", "text_hash"]
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("node"))
    joined = candidates.join(texts, join_keys).withColumn("repeat", row_number)
    return joined.where("repeat = 1").select("node", "n_shingles", "registers", "text")


def _build_pivot_buckets(members: DataFrame) -> DataFrame:
    """Build one bucket per pivot, in which the other nodes are compared only with the pivot."""
    pivot_members = members.select(
        col("pivot").alias("bucket"), "node", "weight"
    ).distinct()
    return pivot_members.selectExpr(
        "*", "node != bucket AS settled", "node AS label", f"{ANY_BAND} AS band"
    )


def _find_multi_label_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with multiple labels, marking the largest cluster in each as ``settled``."""
    cluster_sizes = members.groupBy("bucket", "label").agg(count("*").alias("size"))
    bucket_stats = build_lookup_table(
        cluster_sizes,
        ["bucket"],
        count("*").alias("classes"),
        expr("max(struct(size, label)).label AS largest"),
    )
    return members.join(bucket_stats.where("classes > 1"), "bucket").selectExpr(
        "bucket", "node", "weight", "label = largest AS settled", "label", "band"
    )


def _find_verified_components(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute connected components of member labels from the verified edges in each bucket."""
    with WorkingTable() as member_table:
        tiles = assign_tiles(member_table.store(members), BLOCK_SHINGLES)
        tiles = tiles.select(*TILE_COLUMNS, "band", "label")
        schema = ", ".join(f"{name} {dtype}" for name, dtype in tiles.dtypes)
        screened = map_tiles(
            tiles.join(candidates.drop("text"), "node"), similarity.screen, schema
        )
        edges = map_tiles(
            screened.join(candidates, "node"), similarity.verify, "src long, dst long"
        )
        return connected_components(edges)
