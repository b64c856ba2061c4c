"""Cross-document line deduplication to remove menus, footers, notices and other boilerplate."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from levybook.llm.text import WHITESPACE
from levybook.operators.joins import build_lookup_table
from levybook.storage.scratch import materialize


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines from ``text`` that are duplicated across documents.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. If a normalised line has
    at least ``min_length`` code points and occurs under at least ``min_documents`` distinct ids, it
    is removed everywhere except in the smallest ``doc_id`` that contains it. ``with_counts`` adds
    ``n_lines`` (before removal) and ``n_dropped``.

    All rows and other columns are preserved, but added columns overwrite any with the same name. A
    null or empty text counts as one empty line and is unchanged. Rows with the same id count as one
    document, and each is cleaned. Rows with a null id are neither counted nor modified.

    Lines are shuffled as 128-bit hashes after map-side counting. Texts are shuffled once, by id.
    """
    occurrences = materialize(_hash_lines(docs, min_length))
    line_stats = build_lookup_table(
        occurrences.select("line_hash", "doc_id").distinct(),
        ["line_hash"],
        count("*").alias("documents"),
        F.min("doc_id").alias("owner"),
    )
    duplicate_positions = (
        occurrences.join(
            line_stats.where(col("documents") >= min_documents), "line_hash"
        )
        .where("doc_id != owner")
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("position").alias("dropped"))
    )
    rows = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    joined = rows.join(duplicate_positions, ["doc_id", "text_hash"], "left")
    columns = {name: col("row").getField(name) for name in docs.columns} | {
        "text": _join_remaining_lines()
    }
    if with_counts:
        columns["n_lines"] = size("lines").cast("long")
        columns["n_dropped"] = coalesce(array_size("dropped"), lit(0)).cast("long")
    return joined.withColumn("lines", _split_lines("row.text")).select(
        *(column.alias(name) for name, column in columns.items())
    )


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash each line of at least ``min_length``. ``text_hash`` distinguishes rows sharing an id."""
    texts = docs.where("doc_id IS NOT NULL").select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    lines = texts.select(
        "*", posexplode(_split_lines("text")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITESPACE)))
    # ASCII fast path: lower() gives the same result as translate() and is many times faster.
    normalised = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    line_hash = substring(unhex(sha2(normalised, 256)), 1, 16)
    return trimmed.where(length("line") >= min_length).select(
        "doc_id", "text_hash", "position", line_hash.alias("line_hash")
    )


def _join_remaining_lines() -> Column:
    """Concatenate the ``lines`` whose positions are not in ``dropped``, in linear time."""
    positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(transform(positions, lambda i: get("lines", i)), "\n")
    return when(col("dropped").isNull(), col("row.text")).otherwise(cleaned_text)
