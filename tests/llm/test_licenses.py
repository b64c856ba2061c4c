"""Tests for license detection in synthetic texts, including a brute-force comparison."""

import pytest
from pyspark.sql.functions import lit

from levybook.llm.license_templates import TEMPLATES, LicenseTemplate
from levybook.llm.licenses import choose_passage_banding, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support.compare import collect_sorted


def collect_license_matches(spark, texts, *columns, **options):
    matches_df = scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
    return collect_sorted(matches_df, "doc_id", "license", *columns)


def test_each_template_matches_only_its_license_at_every_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(5)]
    texts = [
        f"{random_text(offset, offset)} {template.text} {random_text(9, offset)}"
        for template, offset in cases
    ]
    assert collect_license_matches(spark, texts, "containment", "first_word") == [
        (doc_id, template.license, 1, offset)
        for doc_id, (template, offset) in enumerate(cases)
    ]


def test_detects_each_supported_license_from_spdx_tag_alone(spark):
    spdx_ids = sorted(
        {
            template.license
            for template in TEMPLATES
            if "LicenseRef" not in template.license
        }
    )
    texts = [
        f"// SPDX-License-Identifier: {spdx_id}"
        for spdx_id in [*spdx_ids, "Zlib", "EPL-2.0"]
    ]
    assert collect_license_matches(spark, texts) == list(enumerate(spdx_ids))


def test_ignores_case_line_breaks_and_comment_markers(spark):
    text = "/* Licensed UNDER the\n * Apache  License,\r\n * Version 2.0 */ x # all rights reserved"
    assert collect_license_matches(
        spark, [text], "family", "first_word", "end_word"
    ) == [
        (0, "Apache-2.0", "permissive", 1, 8),
        (0, "LicenseRef-All-Rights-Reserved", "restricted", 9, 12),
    ]


def test_scattered_shingles_do_not_match(spark):
    scattered = f"under the MIT {random_text(1, 30)} the MIT License {random_text(2, 30)} all rights"
    assert (
        collect_license_matches(
            spark, [scattered, "rights reserved", "the Apache helicopter, version 2.0"]
        )
        == []
    )


@pytest.mark.parametrize("length", [11, 12, 20, 60])
def test_edited_notice_matches_agree_with_brute_force_containment(spark, length):
    notice = random_text(0, length, 10**6)
    texts = [
        f"{random_text(seed, seed % 11)} {replace_random_words(notice, seed, seed % (length // 5 + 1))} {random_text(-1, 9)}"
        for seed in range(1, 300)
    ]

    def max_containment(text):
        words, notice_words = text.split(), notice.split()
        passages = (words[start : start + length] for start in range(len(words)))
        shingles = set(zip(notice_words, notice_words[1:]))
        return max(
            len(shingles & set(zip(passage, passage[1:]))) for passage in passages
        ) / len(shingles)

    expected = [
        (doc_id, "own", max_containment(text)) for doc_id, text in enumerate(texts)
    ]
    expected = [row for row in expected if row[2] >= 0.8]
    assert 100 < len(expected) < 290
    templates = [LicenseTemplate("own", "any", notice)]
    assert (
        collect_license_matches(spark, texts, "containment", templates=templates)
        == expected
    )


def test_banding_meets_target_collision_probability():
    assert choose_passage_banding(0.8, 1e-4).collision_probability(0.8) >= 1 - 1e-4
    assert choose_passage_banding(1, 1e-4).bands == 1


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    long_row = (9, f"{random_text(9, 200_000)} CC BY-SA 3.0")
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "CC BY 4.0"), long_row, long_row]
    docs_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["key", "start", "license"], lit(0))
    )
    assert collect_sorted(
        scan_licenses(docs_df), "doc_id", "license", "first_word"
    ) == [
        (None, "CC-BY-4.0", 0),
        (9, "CC-BY-SA-3.0", 200_000),
    ]


@pytest.mark.parametrize(
    "templates", [[], [LicenseTemplate("short", "any", "two words")]]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(make_documents_df(spark, []), templates)
