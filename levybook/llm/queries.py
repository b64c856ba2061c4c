"""Corpus operators with production parameters, each run on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from levybook.llm.embedding_duplicates import cluster_embeddings
from levybook.llm.language_model import score_pseudo_likelihood, train_masked_model
from levybook.llm.licenses import scan_licenses
from levybook.llm.lines import drop_repeated_lines
from levybook.llm.mixing import plan_mix
from levybook.llm.near_duplicates import Similarity, cluster_near_duplicates
from levybook.llm.ordinal import OrdinalModel
from levybook.llm.packing import pack_documents, explode_pieces
from levybook.llm.quality import ratings_from_flags, score_quality, train_quality_model
from levybook.llm.search import ImpactIndex
from levybook.llm.warc import get_intact_records, read_archives, write_archives
from levybook.storage.scratch import generate_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train a quality classifier on the ``labels`` and ``documents`` tables."""
    ratings_df = ratings_from_flags(read_table(spark, data_dir, "labels"))
    return train_quality_model(read_table(spark, data_dir, "documents"), ratings_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``kept`` flag."""
    df = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return df.select("doc_id", "expected_grade", "tail_probability", "kept")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs_df, train_masked_model(docs_df))


def with_checksums(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into pieces, each with its token ids and their CRC-32."""
    return explode_pieces(sequences_df).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    sequences_df = pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return with_checksums(sequences_df).drop("token_ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its remaining text's SHA-256."""
    df = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return df.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the intact records."""
    archive_dir = output_dir or generate_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return get_intact_records(read_archives(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on two-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    clusters_df = cluster_near_duplicates(
        docs_df, Similarity(shingle_words=2, threshold=0.8)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and cluster at a cosine similarity of at least 0.9."""
    clusters_df = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )
    return clusters_df.select("vec_id", "n_links", "component_id", "kept")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by inner product for each id that is a multiple of 50."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    sampled_df = vectors_df.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    queries_df = sampled_df.select(col("vec_id").alias("query_id"), "embedding")
    return ImpactIndex(vectors_df, scale=256).search(queries_df, k=5, skip_own_id=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, cycling source weights of 5, 2 and 1."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
