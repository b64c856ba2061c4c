"""Joins and lookups for inputs with hot keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, pmod, struct, xxhash64

from levybook.storage.scratch import materialize

MAX_LISTED_KEYS = 500


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the sorted, distinct non-null values of a low-cardinality column (dates, buckets)."""
    values = (row[0] for row in df.select(column).distinct().collect())
    return sorted(value for value in values if value is not None)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the result can replace a full outer join with one shuffle unaffected by key skew.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_listed_keys: int = MAX_LISTED_KEYS
) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``.

    Up to ``max_listed_keys`` keys become an IN filter, which is pushed down to the scan and avoids
    shuffling ``df`` on what are usually its hottest keys. Larger key sets use a semi join.
    """
    keys = keys_df.select(key)
    key_values = [row[0] for row in keys.limit(max_listed_keys + 1).collect()]
    if len(key_values) <= max_listed_keys:
        return df.where(col(key).isin(key_values))
    return df.join(keys, key, "left_semi").select(df.columns)


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a DataFrame that may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle, and the join would
    reuse the partitioning of a plain ``groupBy(keys)``. Grouping by a struct of the keys forces the
    join to reshuffle this smaller side. The leading hash lets Spark compare integers when a string
    aggregate forces sort-based aggregation.
    """
    key_struct = struct(*keys).alias("_key")
    if not aggregates:
        return df.select(key_struct).distinct().select("_key.*")
    grouped = df.groupBy(F.hash(*keys).alias("_hash"), key_struct).agg(*aggregates)
    return grouped.selectExpr("_key.*", "* EXCEPT (_hash, _key)")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose keys occur in ``right``. Either side may be skewed."""
    return left.join(build_lookup_table(right, keys), list(keys), "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows whose keys do not occur in ``right``, treating nulls as equal."""
    right_keys = right.select(struct(*keys).alias("_known"))
    return left.join(right_keys, struct(*keys) == col("_known"), "left_anti")


class SaltedSide:
    """One side of an inner equi-join, with its hot keys salted.

    A key with more than ``lane_rows`` rows is split into as many salt buckets (lanes) as needed by
    hashing ``salt_cols``, and `join` replicates the other side's matching rows to each bucket.
    Spark's built-in skew handling uses shuffle input size, so it helps neither a join with high
    fan-out nor a side that is partitioned once and joined many times.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_cols: Sequence[str],
        lane_rows: int,
    ):
        self._keys = list(keys)
        num_salts = ceil(count("*") / lane_rows).alias("_lanes")
        hot_keys = materialize(
            build_lookup_table(rows, keys, num_salts).where("_lanes > 1")
        )
        self._crowded = None if hot_keys.isEmpty() else hot_keys
        self._join_keys = self._keys if self._crowded is None else [*keys, "_lane"]
        self._rows = self._in_lanes(rows, pmod(xxhash64(*salt_cols), "_lanes"))

    def _in_lanes(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._crowded is None:
            return rows
        with_salt_counts = rows.join(self._crowded, self._keys, "left").fillna(
            1, "_lanes"
        )
        return with_salt_counts.withColumn("_lane", salt).drop("_lanes").hint("merge")

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join this side with ``other`` on the join keys."""
        replicated = self._in_lanes(other, expr("explode(sequence(0L, _lanes - 1))"))
        return self._rows.join(replicated, self._join_keys).drop("_lane")

    @contextmanager
    def pinned(self) -> Iterator["SaltedSide"]:
        """Cache this side partitioned and sorted, so repeated joins shuffle only the other side."""
        uncached = self._rows
        self._rows = uncached.repartition(*self._join_keys).sortWithinPartitions(
            *self._join_keys
        )
        try:
            self._rows.persist().count()
            yield self
        finally:
            self._rows.unpersist()
            self._rows = uncached
