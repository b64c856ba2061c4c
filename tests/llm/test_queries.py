"""Tests for the predefined queries and the pipeline, covering edge-case rows and empty tables."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit, translate

import corpus_pipeline
from levybook.definitions import build_definition_sql
from levybook.llm import queries
from levybook.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support.compare import collect_multiset, collect_sorted

QUERIES = [
    queries.quality_scores,
    queries.pseudo_likelihoods,
    queries.packed_pieces,
    queries.deduplicated_lines,
    queries.archived_pages,
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.top_inner_products,
    queries.source_mix,
    queries.license_notices,
    corpus_pipeline.run,
]

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 5000 + index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS * 2)
    ],
    "pages": [
        {"page_id": 5000 + index, "html": text}
        for index, text in enumerate(EDGE_CASE_TEXTS * 2)
    ],
    "embeddings": [
        {"vec_id": 5000 + 50 * index, "embedding": vector}
        for index, vector in enumerate(
            [None, [0] * 64, [None] * 64, [float("nan")] * 64]
        )
    ],
    "labels": [{"doc_id": 5000}],
}


def write_tables(output_dir, small_dir, transform):
    for name in EDGE_CASE_ROWS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(transform(name, table), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory):
    def append_edge_case_rows(name, table):
        return pa.concat_tables(
            [table, pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)]
        )

    return write_tables(
        tmp_path_factory.mktemp("corpus"), small_dir, append_edge_case_rows
    )


@pytest.fixture(scope="module")
def no_corpus_dir(small_dir, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("none"), small_dir, lambda _, table: table[:0]
    )


@pytest.mark.parametrize(
    "name",
    sorted(path.stem for path in Path(queries.__file__).parent.glob("sql/*.sql")),
)
def test_query_matches_sql_definition(spark, corpus_dir, name):
    with duckdb.connect() as connection:
        for table in EDGE_CASE_ROWS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(build_definition_sql(name))
        result_df = getattr(queries, name)(spark, corpus_dir)
        assert result_df.columns == expected.columns
        assert collect_sorted(result_df) == sorted(expected.fetchall())


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, no_corpus_dir, query):
    assert query(spark, no_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.source_mix, queries.license_notices]
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, corpus_dir, capsys, query):
    query(spark, corpus_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_each_pipeline_stage_transforms_previous_stage_output(spark, corpus_dir):
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    longest_first_df = docs_df.join(
        labels_df.where("quality = 1 AND toxic = 0"), "doc_id"
    ).orderBy(desc("n_chars"))
    original = longest_first_df.first()
    near_duplicate_df = docs_df.where(col("doc_id") == original.doc_id).withColumns(
        {"doc_id": lit(9000).cast("long"), "text": translate("text", " ", "\t")}
    )
    duplicates_df = docs_df.where("doc_id >= 5000")
    null_id_df = duplicates_df.withColumn("doc_id", lit(None).cast("long"))
    dirty_df = docs_df.union(near_duplicate_df).union(duplicates_df).union(null_id_df)
    results = [
        dirty_df.withColumns(
            dict.fromkeys(["kept", "n_lines", "copies", "row"], lit("own"))
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    input_df, clean_df, line_deduped_df, deduped_df, mixed_df, packed_df = results
    assert all(df.dtypes == input_df.dtypes for df in results[:-1])

    rejected_df = input_df.join(clean_df, "doc_id", "left_anti").join(
        labels_df, "doc_id"
    )
    assert (1, 0) not in collect_multiset(
        rejected_df, "quality", "toxic"
    ) and rejected_df.count() >= 10
    assert collect_multiset(line_deduped_df, "doc_id") == collect_multiset(
        clean_df, "doc_id"
    )
    assert line_deduped_df.where("n_chars != length(text)").isEmpty()
    assert (
        line_deduped_df.agg(F.sum("n_chars")).first()
        < clean_df.agg(F.sum(length("text"))).first()
    )
    assert collect_multiset(deduped_df, "doc_id").keys() & {
        (original.doc_id,),
        (9000,),
    } == {(original.doc_id,)}
    assert set(collect_multiset(mixed_df)) < set(collect_multiset(deduped_df)) and max(
        collect_multiset(mixed_df).values()
    ) in (2, 3)
    assert collect_multiset(packed_df.where("start = 0"), "doc_id") == collect_multiset(
        mixed_df, "doc_id"
    )
