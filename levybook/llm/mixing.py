"""Mix sources to target weights using Pareto order sampling (Rosén, 1997)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from levybook.llm.text import WORD_PATTERN
from levybook.operators.joins import build_lookup_table
from levybook.operators.running import with_running_aggregates
from levybook.storage.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Inclusion probabilities are clamped to [MARGIN, 1 - MARGIN] to keep their odds finite.
MARGIN = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` to sample of each ``doc_id``, ``source``, ``text`` row.

    ``weights`` is either a mapping from source to weight (0 if absent) or a list assigned
    round-robin to the sources in code point order, nulls last. The budget, ``budget_share`` of the
    total word count, is split across sources by weight. Each ``target`` is capped at ``max_copies``
    times its ``source_size``, and the excess is redistributed to the other sources.

    For a target of 2.4 times the source size, every document gets two copies and the remaining 0.4
    is sampled. Each document's inclusion probability is proportional to its ``preference``, which
    defaults to the log of its ``size`` in words so that fragments are sampled less often. Documents
    are ranked by the odds of a uniform hash divided by their inclusion odds. The sample has a fixed
    size in words: it is the prefix of the ranking closest to the target, so the error is at most
    half a document.

    Returns ``doc_id``, ``source``, ``text_hash``, ``size``, ``source_size``, ``target`` and
    ``copies`` per row. A row without words has size 0 and no copies. Null is a valid source or id,
    and duplicate rows are counted separately. A null or negative preference is treated as 0. The
    result is deterministic for the same rows and seed, regardless of row order or partitioning.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    clamped_preference = (
        lit(None) if preference is None else greatest(preference, lit(0))
    )
    doc_stats = docs.select(
        "doc_id",
        # Wrapping the source in a struct gives a null-safe join key that sorts nulls last.
        struct(isnull("source").alias("unnamed"), "source").alias("stratum"),
        xxhash64("text").alias("text_hash"),
        word_count.alias("size"),
        clamped_preference.cast("double").alias("preference"),
        # Tiebreaker for otherwise identical rows, so a large group of duplicates can span tasks.
        monotonically_increasing_id().alias("turn"),
    )
    # Use decimals so that sums do not depend on row order.
    decimal_preference = coalesce("preference", log1p("size")).cast("decimal(18, 6)")
    doc_sizes = materialize(doc_stats.withColumn("preference", decimal_preference))
    sources = doc_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        expr("CAST(sum(CAST(size AS INT) * preference) AS DOUBLE) AS preferred_size"),
    )
    targets = compute_source_targets(
        _with_source_weights(materialize(sources), weights), budget_share, max_copies
    )
    return _sample_copies(doc_sizes.join(targets, "stratum"), seed)


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` according to a `plan_mix` plan, preserving all columns.

    Rows with the same id, source and text are replicated in their own partitions rather than
    gathered in one task. If only some of them were sampled, only that many get the extra copy.
    """
    join_key = struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias(
        "key"
    )
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    copy_counts = build_lookup_table(
        plan.select(struct("doc_id", "source", "text_hash").alias("key"), "copies"),
        ["key"],
        F.min("copies").alias("each"),
        expr("sum(copies) - min(copies) * count(*) AS extra"),
    )
    selected_docs = keyed_docs.join(copy_counts.where("each > 0"), "key")
    base_rows = selected_docs.select("row", explode(sequence(lit(1), "each"))).select(
        "row.*"
    )
    extra_counts = materialize(copy_counts.where("extra > 0"))
    return (
        base_rows
        if extra_counts.isEmpty()
        else base_rows.union(_select_extra_copies(keyed_docs.join(extra_counts, "key")))
    )


def _select_extra_copies(duplicates: DataFrame) -> DataFrame:
    """Select ``extra`` rows for each ``key``."""
    indexed = materialize(duplicates.withColumn("turn", monotonically_increasing_id()))
    numbered = with_running_aggregates(
        indexed.withColumn("one", lit(1)), ["key"], ["turn"], {"number": "one"}
    )
    return numbered.where("number <= extra").select("row.*")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` column for each source.

    Sources can have high cardinality (e.g. web hosts), so they are not collected to the driver.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        named_weights = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        weight_map = create_map(
            *(lit(item) for entry in named_weights for item in entry)
        )
        weight = when(col("stratum.unnamed"), float(weights.get(None, 0))).otherwise(
            try_element_at(weight_map.cast("map<string, double>"), "stratum.source")
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked = with_running_aggregates(
        sources.withColumn("one", lit(1)), [], ["stratum"], sums={"rank": "one"}
    )
    weight_index = ((col("rank") - 1) % len(values)).cast("int")
    return ranked.withColumn(
        "weight", lit(list(map(float, values)))[weight_index]
    ).drop("one", "rank")


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count to sources with ``stratum``, ``source_size`` and ``weight``.

    Uses water-filling: each target is the smaller of its cap and its weight times a common level.
    Capping sources in the order they saturate raises the level for the rest, up to the first
    unsaturated source. The final level is the maximum along that order, so no iteration is needed.
    """
    capped = sources.withColumn("cap", col("source_size") * max_copies)
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    active_sources = capped.where("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    running_totals = with_running_aggregates(
        active_sources, [], ["full_at", "stratum"], {"caps": "cap", "weights": "weight"}
    )
    total_weight = active_sources.agg(F.sum("weight")).first()[0] or 0.0
    remaining_words = budget_share * total_words - (col("caps") - col("cap"))
    remaining_weight = col("weight") + greatest(total_weight - col("weights"), lit(0))
    level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = least(col("cap").cast("double"), col("weight") * level)
    return materialize(capped.withColumn("target", target).drop("cap"))


def _odds(probability: Column) -> Column:
    clamped = least(greatest(probability, lit(MARGIN)), lit(1 - MARGIN))
    return clamped / (1 - clamped)


def _sample_copies(docs: DataFrame, seed: int) -> DataFrame:
    """Assign each document its guaranteed copies, plus one for the top-ranked documents.

    No single task has to hold an entire source.
    """
    base_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - base_copies * col("source_size")
    inclusion_probability = try_divide(
        remainder * col("preference"), col("preferred_size")
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 11) / 2.0**53
    )
    output_cols = ["doc_id", "text_hash", "size", "source_size", "target"]
    rank = _odds(uniform) / _odds(inclusion_probability)
    ranked = docs.select("stratum", *output_cols, "turn", rank.alias("rank"))
    order_cols = ["rank", "doc_id", "text_hash", "turn"]
    running_totals = with_running_aggregates(
        ranked, ["stratum"], order_cols, {"words": "size"}
    )
    is_sampled = col("words") - col("size") / 2 < remainder
    copies = when(col("size") > 0, base_copies + is_sampled.cast("long")).otherwise(0)
    return running_totals.select("stratum.source", *output_cols, copies.alias("copies"))
