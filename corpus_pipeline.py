"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, so empty input gives empty output and extra columns pass
through. Null and duplicate handling is documented on each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from levybook.llm.lines import drop_repeated_lines
from levybook.llm.mixing import plan_mix, apply_mix_plan
from levybook.llm.near_duplicates import drop_near_duplicates
from levybook.llm.packing import pack_documents
from levybook.llm.quality import filter_by_quality
from levybook.llm.queries import (
    SOURCE_WEIGHTS,
    quality_model,
    read_table,
    with_checksums,
)
from levybook.storage.scratch import WorkingTable


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents more likely to be junk or toxic than clean, using the labels in ``sf_dir``."""
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents (the first one keeps them) and recompute ``n_chars``."""
    return drop_repeated_lines(docs, with_counts=False).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original id."""
    return apply_mix_plan(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the segments with their token ids."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("line_dedup", remove_shared_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, then replaces the
    previous output. Losing an executor therefore only reruns tasks of the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    working_table = WorkingTable()
    for _, stage in STAGES:
        docs = working_table.store(stage(spark, docs, sf_dir))
    return docs
