"""Tests for line-level deduplication across documents."""

from pyspark.sql.functions import lit

from levybook.llm.lines import drop_repeated_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support.compare import collect_sorted

FOOTER = "a footer on every page"


def collect_deduplicated_docs(spark, rows, **options):
    result_df = drop_repeated_lines(make_documents_df(spark, rows), **options)
    return collect_sorted(result_df, "doc_id", "text", "n_lines", "n_dropped")


def test_keeps_duplicate_line_only_in_first_document(spark):
    rows = [
        (1, f"{FOOTER}\nfirst\n{FOOTER}"),
        (2, f"\t{FOOTER.upper()} \r\nsecond\n\n{FOOTER}\n"),
        (3, FOOTER),
        (4, "twice in one document\ntwice in one document"),
    ]
    assert collect_deduplicated_docs(spark, rows) == [
        (1, rows[0][1], 3, 0),
        (2, "second\n\n", 5, 2),
        (3, "", 1, 1),
        (4, rows[3][1], 2, 0),
    ]


def test_length_counts_code_points_and_normalization_is_ascii_only(spark):
    first_lines = ["😀" * 9, "é" * 10, "École du Nord", "Éire and Cork", " ten letters"]
    second_lines = ["😀" * 9, "é" * 10, "école du Nord", "ÉIRE AND CORK", "ten letters"]
    result = collect_deduplicated_docs(
        spark, [(1, "\n".join(first_lines)), (2, "\n".join(second_lines))]
    )
    assert result[1] == (2, "\n".join(second_lines[::2]), 5, 2)


def test_threshold_counts_documents_not_lines(spark):
    rows = [(1, FOOTER), (2, f"{FOOTER}\n{FOOTER}")]
    assert [
        row[3] for row in collect_deduplicated_docs(spark, rows, min_documents=3)
    ] == [0, 0]
    assert [
        row[3]
        for row in collect_deduplicated_docs(
            spark, [*rows, (3, FOOTER)], min_documents=3
        )
    ] == [0, 2, 1]


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(spark):
    footer_rows = [
        (None, FOOTER),
        (20, FOOTER),
        (20, FOOTER),
        (21, FOOTER),
        (21, f"own\n{FOOTER}"),
    ]
    result = collect_deduplicated_docs(
        spark, [*enumerate(EDGE_CASE_TEXTS), *footer_rows]
    )
    assert [row[1] for row in result] == [
        FOOTER,
        *EDGE_CASE_TEXTS,
        FOOTER,
        FOOTER,
        "",
        "own",
    ]
    assert result[1:3] == [(0, None, 1, 0), (1, "", 1, 0)]


def test_deduplicates_copy_of_document_with_many_lines(spark):
    text = "\n".join(f"line number {number}" for number in range(100_000))
    assert collect_deduplicated_docs(spark, [(1, text), (2, f"{text}\nend")])[1] == (
        2,
        "end",
        100_001,
        100_000,
    )


def test_preserves_extra_columns_regardless_of_name(spark):
    extra_cols = ["row", "lines", "dropped", "text_hash", "position", "a.b"]
    docs_df = make_documents_df(spark, [(1, FOOTER), (2, FOOTER)]).withColumns(
        dict.fromkeys(extra_cols, lit(7))
    )
    result_df = drop_repeated_lines(docs_df, with_counts=False)
    assert result_df.columns == docs_df.columns
    assert collect_sorted(result_df)[1] == (2, "", None, *[7] * len(extra_cols))
