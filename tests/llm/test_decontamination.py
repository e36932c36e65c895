import re

import duckdb
import pytest

from ebbtide.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from ebbtide.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from ebbtide.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_text,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, physical_plan

# Synthetic benchmark data.
QUESTION = generate_text(1, 30)
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (12, QUESTION[:120]),
    (2, "Two Words"),
    (3, "?!"),
    (4, None),
    (None, "nameless"),
]


def make_benchmark(spark, items=ITEMS):
    return with_clashing_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in ITEMS
    ):
        for ngram in (
            item_words[i : i + 10]
            for i in range(max(len(item_words) - 9, bool(item_words)))
        ):
            for i in range(len(doc_words)):
                if doc_words[i : i + len(ngram)] == ngram:
                    hit_positions.update(range(i, i + len(ngram)))
                    matched_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "max_bytes, join", [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_contamination_matches_brute_force_without_python_udfs(spark, max_bytes, join):
    nine_gram, ten_gram = (
        " ".join(QUESTION.split()[5 : 5 + count]) for count in (9, 10)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION.upper(),
        nine_gram,
        ten_gram.replace(" ", "_,\n"),
        mutate_text(QUESTION, 1, 1),
        "a nameless one",
    ]
    texts += [
        "two words TWO-words two",
        f"{generate_text(2, 20_000)} {QUESTION} {ten_gram}",
    ]
    docs = with_clashing_columns(make_documents(spark, texts))
    result_df = find_contamination(
        docs, make_benchmark(spark), max_broadcast_bytes=max_bytes
    )
    assert join in physical_plan(result_df) and not re.search(
        "Python|Pandas|InArrow", physical_plan(result_df)
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == dict(
        enumerate(map(brute_force, texts))
    )


def test_handles_hot_benchmark_item_without_broadcast(spark, either_join):
    texts = [
        f"{generate_text(n, 40)} {QUESTION if n % 3 == 0 else ''}"
        for n in range(100, 190)
    ]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark), max_broadcast_bytes=0
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == dict(
        enumerate(map(brute_force, texts))
    )


def test_benchmark_overlap_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'")
    expected = connection.sql(BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_overlap(spark, small_dir), expected)


def test_removes_contaminated_spans_or_documents(spark):
    texts = [
        "- Say Two words, then É; two WORDS!",
        "clean text",
        "clean text",
        None,
        "two words",
    ]
    docs = with_clashing_columns(make_documents(spark, texts, [1, 2, 2, 3, 4]))
    cleaned_df = remove_contaminated_spans(docs, make_benchmark(spark))
    filtered_df = drop_contaminated(docs, make_benchmark(spark))
    assert cleaned_df.columns == filtered_df.columns == docs.columns
    assert collect_by_id(cleaned_df, "text") == {
        1: "- Say then É; ",
        2: "clean text",
        3: None,
        4: "",
    }
    assert collect_by_id(filtered_df, "text") == {2: "clean text", 3: None}


def test_empty_tables(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark)
    ).isEmpty()
    result_df = find_contamination(
        make_documents(spark, ["two words"]), make_benchmark(spark, [])
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "spans") == {0: (2, 0, [])}
