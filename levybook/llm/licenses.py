"""License notice detection using MinHash LSH over sliding windows.

Texts and templates are split into two-word shingles. Each text window is hashed to banded MinHash
keys, which are joined to the keys of all template windows. A collision gives the template's likely
offset in the text, and the match is verified exactly against the shingles around that offset.

Only the templates are broadcast, and only candidate passages are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from levybook.llm.license_templates import TEMPLATES, LicenseTemplate
from levybook.storage.scratch import materialize

# Limits the broadcast size: a template has at most one window per word and a few keys per window.
MAX_TEMPLATE_WORDS = 100_000


@dataclass(frozen=True)
class BandingConfig:
    """Windows of ``width`` shingles, one every ``stride``, with ``bands`` of ``rows`` MinHashes.

    Templates are windowed at every position, so any text window inside a notice has an exact
    counterpart regardless of alignment. An unmodified notice therefore always collides; see
    `collision_probability` for modified ones.
    """

    width: int
    stride: int
    rows: int
    bands: int

    @property
    def shortest_template(self) -> int:
        """The minimum number of shingles guaranteed to contain a full window."""
        return self.width + self.stride - 1

    def collision_probability(self, containment: float) -> float:
        """Return a window's collision probability given its fraction of unchanged shingles."""
        jaccard = containment / (2 - containment)
        return 1 - (1 - jaccard**self.rows) ** self.bands


# If more than half of a short notice's shingles are unchanged, two of them are consecutive.
SHORT_NOTICE_BANDING = BandingConfig(width=2, stride=1, rows=4, bands=1)


def choose_passage_banding(min_containment: float, miss_rate: float) -> BandingConfig:
    """Choose enough bands to meet ``miss_rate`` for a single window at ``min_containment``."""
    single_band = BandingConfig(width=8, stride=4, rows=2, bands=1)
    band_miss_rate = 1 - single_band.collision_probability(min_containment)
    n_bands = math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1
    return BandingConfig(
        single_band.width, single_band.stride, single_band.rows, n_bands
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``license`` detected anywhere in ``text``.

    Words are case-insensitive runs of letters and digits, so line breaks, punctuation and comment
    markers are ignored. A template matches a passage, at most slightly longer than itself, that
    contains at least ``min_containment`` of its distinct shingles. Each row has the ``family``, the
    best ``containment`` and the zero-based span from ``first_word`` to ``end_word`` (exclusive).
    If the best spans of two licenses overlap (e.g. two versions), the better match is kept.

    Texts that are null or contain no notice produce no rows. Rows with the same id, including null,
    are treated as one document. Templates must have at least three words.
    """
    if not (0.5 < min_containment <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "min_containment must exceed 0.5, and miss_rate lie between 0 and 1"
        )
    passage_banding = choose_passage_banding(min_containment, miss_rate)
    template_df = _build_template_table(docs.sparkSession, templates)
    is_passage = size("shingles") >= passage_banding.shortest_template
    index = _generate_band_keys(
        template_df, passage_banding, every_position=True
    ).where(col("wide") == is_passage)
    # Adjacent windows share keys. Keep only the first offset; the margin covers the difference.
    key_offsets = index.groupBy(
        "key", "template", expr(f"start div {passage_banding.width}")
    ).agg(F.min("start").alias("place"), F.max(size("shingles")).alias("length"))
    doc_keys = _generate_band_keys(
        _with_shingles(docs.select("doc_id", "text")), passage_banding
    )
    margin = expr(f"least(length, {passage_banding.width}) + int(length / 4)")
    offset = col("start") - col("place")
    start = greatest(offset - margin, lit(0))
    candidates = doc_keys.join(broadcast(key_offsets), "key").select(
        "doc_id",
        "template",
        start.alias("first"),
        F.slice("shingles", start + 1, offset + col("length") + margin - start).alias(
            "passage"
        ),
    )
    verified = _verify_candidates(
        candidates.distinct().join(broadcast(template_df), "template")
    )
    return _select_best_matches(verified.where(col("containment") >= min_containment))


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with an ordered array of hashed two-word ``shingles``."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    shingles = transform(
        F.slice("words", 2, size("words")),
        lambda word, i: xxhash64(get("words", i), word),
    )
    return (
        df.withColumn("words", words)
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a table of template ids and shingles, validated against `MAX_TEMPLATE_WORDS`."""
    fields = [
        lit([getattr(template, name) for template in templates])
        .cast("array<string>")
        .alias(name)
        for name in LicenseTemplate._fields
    ]
    arrays_df = spark.range(0, 1, 1, 1).select(*fields)
    rows = arrays_df.select(
        posexplode(arrays_zip(*LicenseTemplate._fields)).alias("template", "fields")
    )
    template_df = materialize(_with_shingles(rows.select("template", "fields.*")))
    min_shingles, total_words = template_df.agg(
        F.min(size("shingles")), F.sum(size("shingles") + 1)
    ).first()
    if (
        not templates
        or min_shingles < SHORT_NOTICE_BANDING.shortest_template
        or total_words > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Give templates of three words or more, {MAX_TEMPLATE_WORDS} at most"
        )
    return template_df


def _generate_band_keys(
    df: DataFrame, passage_banding: BandingConfig, every_position: bool = False
) -> DataFrame:
    """Generate one row per window and band, with its ``key``, ``start`` offset and ``wide`` flag.

    The exploded rows exist only inside a codegen loop, which reads the shingles without copying.
    """

    def get_banding_param(name: str) -> Column:
        wide = getattr(passage_banding, name)
        narrow = getattr(SHORT_NOTICE_BANDING, name)
        return when(col("wide"), wide).otherwise(narrow)

    def build_band_key(banding: BandingConfig) -> Column:
        shingles = [col(f"shingle_{offset}") for offset in range(banding.width)]
        minhashes = (
            least(
                *(
                    xxhash64(shingle.bitwiseXOR(col(f"salt_{row}")))
                    for shingle in shingles
                )
            )
            for row in range(banding.rows)
        )
        return xxhash64(*minhashes)

    stride = lit(1) if every_position else get_banding_param("stride")
    last_start = size("shingles") - get_banding_param("width")
    starts = when(last_start >= 0, sequence(lit(0), last_start, stride))
    max_rows = max(passage_banding.rows, SHORT_NOTICE_BANDING.rows)
    bands = when(col("wide"), lit(list(range(passage_banding.bands)))).otherwise(
        lit(list(range(SHORT_NOTICE_BANDING.bands)))
    )
    return (
        df.withColumn("wide", explode(lit([False, True])))
        .withColumn("start", explode(starts))
        .withColumns(
            {
                f"shingle_{offset}": get("shingles", col("start") + offset)
                for offset in range(passage_banding.width)
            }
        )
        .withColumn("band", explode(bands))
        .withColumns(
            {f"salt_{row}": col("band") * max_rows + row for row in range(max_rows)}
        )
        .select(
            *df.columns,
            "wide",
            "start",
            when(col("wide"), build_band_key(passage_banding))
            .otherwise(build_band_key(SHORT_NOTICE_BANDING))
            .alias("key"),
        )
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Compute each template's exact ``containment`` in its ``passage`` and the matching span."""
    intersections = candidates.withColumn(
        "shared", array_intersect("shingles", "passage")
    )
    positions = transform("shared", lambda shingle: array_position("passage", shingle))
    return intersections.select(
        "doc_id",
        "license",
        "family",
        (size("shared") / size(array_distinct("shingles"))).alias("containment"),
        size("shared").alias("matched"),
        (col("first") + array_min(positions) - 1).alias("first_word"),
        (col("first") + array_max(positions) + 1).alias("end_word"),
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select the best match per document and license, then drop any that overlap a better one."""
    best_matches = matches.groupBy("doc_id", "license", "family").agg(
        expr(
            "max(struct(containment, matched, -first_word AS early, -end_word AS short)) AS top"
        )
    )
    match = expr(
        "struct(license, family, top.containment, top.matched,"
        " -top.early AS first_word, -top.short AS end_word)"
    )
    # The collected list is bounded: a document has at most one entry per license.
    matches_by_doc = best_matches.groupBy("doc_id").agg(
        collect_list(match).alias("found")
    )
    filtered_matches = expr(
        "filter(found, own -> NOT exists(found, other ->"
        " other.first_word < own.end_word AND own.first_word < other.end_word"
        " AND (other.containment, other.matched) > (own.containment, own.matched)))"
    )
    return matches_by_doc.select("doc_id", inline(filtered_matches)).drop("matched")
