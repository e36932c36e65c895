from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm.license_texts import TEMPLATES, Template
from ebbtide.llm.licenses import scan_licenses
from ebbtide.llm.patience import align, longest_increasing_subsequence
from ebbtide.llm.queries import license_matches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)


@settings(deadline=None, database=None)
@given(st.permutations(range(7)))
def test_finds_longest_increasing_subsequence(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=15), st.text("abcdef", max_size=15))
def test_alignment_pairs_equal_tokens_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def test_aligns_tokens_unique_only_between_anchors():
    assert align("A-x-B-x-C", "AxBxC") == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_detects_each_template_with_correct_license_and_span(spark):
    texts = [
        f"{generate_text(n, 50)}\n# {template.text.upper()}\n{generate_text(-n, 50)}"
        for n, template in enumerate(TEMPLATES)
    ]
    actual = collect_by_id(scan_licenses(make_documents(spark, texts)), "matches")
    for n, template in enumerate(TEMPLATES):
        ((name, coverage, start, stop),) = actual[n]
        assert (name, coverage) == (template.license, 1)
        assert texts[n].encode()[start:stop].decode() == template.text.upper().rstrip(
            "."
        )


def test_handles_edited_repeated_fragmented_and_edge_case_texts(spark):
    # Synthetic license notices.
    edited = (
        TEMPLATES[0]
        .text.replace("free of charge", "without any fee")
        .replace("merge,", "merge, translate,")
    )
    texts = [
        f"{generate_text(1, 300_000)} {edited}",
        "All rights reserved. " * 3,
        f"Released {generate_text(1, 9)} under the {generate_text(2, 9)} MIT {generate_text(3, 9)} License",
        "Released under the Moon License.",
        "reserved rights all",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        scan_licenses(with_clashing_columns(make_documents(spark, texts))),
        "license",
        "coverage",
        "matches",
    )
    assert actual[0][0] == "MIT" and 0.9 < actual[0][1] < 1
    assert [match.start for match in actual[1][2]] == [0, 21, 42]
    assert all(actual[doc_id] == (None, 0, []) for doc_id in range(2, len(texts)))


@pytest.mark.parametrize(("verb", "coverage"), [("licensed", 1), ("offered", 11 / 12)])
def test_notice_with_inserted_words_matches_regardless_of_offset(spark, verb, coverage):
    # Synthetic license notice.
    notice = f"This work is {verb} under the {generate_text(1, 6, 'ba ko')} GNU General Public License, version 3"
    actual = collect_by_id(
        scan_licenses(
            make_documents(spark, [f"{'ba ' * n}{notice}. Ko ba." for n in range(6)])
        ),
        "matches",
    )
    assert actual == {
        n: [("GPL-3.0", coverage, 3 * n, 3 * n + len(notice))] for n in range(6)
    }


def test_detects_dataset_notices_without_false_positives(spark, small_dir):
    texts = collect_by_id(spark.read.parquet(f"{small_dir}/documents.parquet"), "text")
    expected = {
        doc_id: ",".join(
            sorted(
                {
                    name
                    for name, template_text, _ in TEMPLATES
                    if " ".join(template_text.split()) in text
                }
            )
        )
        for doc_id, text in texts.items()
    }
    actual = collect_by_id(license_matches(spark, small_dir), "all_licenses")
    assert any(expected.values()) and all(
        actual[doc_id] == names for doc_id, names in expected.items() if names
    )
    assert all(
        "icense" in texts[doc_id] or "reserved" in texts[doc_id]
        for doc_id in actual
        if actual[doc_id]
    )


def test_handles_custom_templates_ties_duplicates_and_empty_input(spark):
    tied_templates = [
        Template("B", "use as you like"),
        Template("A", "use as you like"),
    ]
    duplicate_docs = make_documents(spark, ["Use as you like"] * 2, [1, 1])
    assert [
        row.license for row in scan_licenses(duplicate_docs, tied_templates).collect()
    ] == ["A", "A"]
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(duplicate_docs, [Template("A", "use it", "never")])
