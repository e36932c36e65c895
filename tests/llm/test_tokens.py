import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbtide.llm import encoding
from ebbtide.llm.encoding import Encoder, get_default_tokenizer_path, get_encoder
from ebbtide.llm.packing import assemble_sequences, split_into_pieces, pack, place
from ebbtide.llm.queries import packed_pieces
from ebbtide.llm.texts import Texts
from ebbtide.llm.token_counts import CountedText, apply_edits, build_trees, count_tokens
from ebbtide.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"ab's1.,é語😀 \n\t\x1c\x85\xa0 　",
    " the",
    "'ll",
    "  ",
    "<|endoftext|>",
]
edge_case_text = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_counted_text(text):
    encoder = get_encoder(get_default_tokenizer_path())
    return CountedText(
        1, text, next(build_trees(Texts.of(pa.array([text])), encoder)), encoder
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(edge_case_text, min_size=1, max_size=4))
def test_segmented_encoding_matches_full_text_encoding(plain_ids, texts):
    segments = get_encoder(get_default_tokenizer_path()).encode(
        Texts.of(pa.array(texts))
    )
    assert [segments.ids(row).tolist() for row in range(len(texts))] == list(
        map(plain_ids, texts)
    )


def test_latin_and_cyrillic_encoding_matches_reference_tokenizer(plain_ids):
    texts = [
        "{0}a{0} {0}{0}1{0}!{0}'{0}\n{0}  {0}".format(chr(code_point))
        for code_point in range(0x530)
    ]
    segments = Encoder(get_default_tokenizer_path()).encode(Texts.of(pa.array(texts)))
    assert [segments.ids(row).tolist() for row in range(len(texts))] == list(
        map(plain_ids, texts)
    )


def test_encoder_is_correct_after_cache_eviction(plain_ids, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 2_000)
    encoder = Encoder(get_default_tokenizer_path())
    for text in (generate_text(seed, 500) for seed in range(5)):
        assert encoder.encode(Texts.of(pa.array([text]))).ids(0).tolist() == plain_ids(
            text
        )


@pytest.mark.parametrize("seed", range(4))
def test_token_counts_stay_exact_after_random_edits(plain_ids, seed):
    rng = random.Random(seed)
    text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=600 * seed))
    document = make_counted_text(text)
    for _ in range(300):
        start = rng.randint(0, len(text))
        stop = start + rng.choice([0, 1, 2, 9, 300])
        replacement = "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 3, 250]))
        )
        text = text[:start] + replacement + text[stop:]
        document.edit(start, stop, replacement)
        assert (document.text, document.tree.total_tokens) == (
            text,
            len(plain_ids(text)),
        )


def test_editing_long_text_reencodes_only_nearby_characters(plain_ids):
    document = make_counted_text(generate_text(1, 100_000))
    document.edit(300_000, 300_004, "new words")
    assert document.reencoded_chars < 400 and document.tree.total_tokens == len(
        plain_ids(document.text)
    )


def test_count_tokens_handles_edge_cases_and_duplicate_rows(spark, plain_ids):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS))
    rows = count_tokens(docs.union(docs)).select("doc_id", "n_tokens").collect()
    assert sorted(rows) == sorted(
        [(doc_id, len(plain_ids(text))) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
        * 2
    )
    assert count_tokens(make_documents(spark, [])).isEmpty()


def test_apply_edits_updates_text_and_counts_from_stored_trees(
    spark, plain_ids, out_dir
):
    count_tokens(
        make_documents(spark, ["one two three", None, "untouched"])
    ).write.parquet(out_dir)
    rows = [
        (0, 2, 0, 3, "1"),
        (0, 1, 4, 7, None),
        (0, 1, 4, 7, None),
        (0, 3, 99, None, "!"),
        (0, 4, None, 1, "?"),
    ]
    rows += [
        (1, 1, -5, 5, "b"),
        (1, 1, -5, 5, "a"),
        (7, 1, 0, 0, "lost"),
        (None, 1, 0, 0, "lost"),
    ]
    edits = create_small_dataframe(
        spark, rows, "doc_id long, edit_no int, start int, stop int, replacement string"
    )
    actual = collect_by_id(
        apply_edits(spark.read.parquet(out_dir), edits), "text", "n_tokens"
    )
    assert actual == {
        doc_id: (text, len(plain_ids(text)))
        for doc_id, text in enumerate(["1  three!", "b", "untouched"])
    }


def test_bin_pack_pairs_large_pieces_then_places_small_ones_by_best_fit():
    assert place([70, 60, 50, 45, 40, 34, 30, 5], 100) == (
        [0, 1, 2, 2, 1, 3, 0, 2],
        [0, 0, 0, 50, 60, 0, 70, 95],
    )
    with pytest.raises(ValueError, match="does not fit"):
        place([101], 100)


def test_documents_round_trip_through_packed_sequences(
    spark, plain_ids, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *[generate_text(n % 50, n % 50) for n in range(150)],
    ]
    docs = with_clashing_columns(make_documents(spark, texts))
    packed_df = pack(
        split_into_pieces(docs.union(docs), capacity=64), capacity=64, pool_pieces=100
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored_ids = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(restored_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored_ids == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, restored_ids.values()))


def test_packed_sequence_count_is_close_to_lower_bound(spark, small_dir):
    num_sequences, num_tokens = (
        packed_pieces(spark, small_dir)
        .selectExpr("count(DISTINCT sequence_id)", "sum(length)")
        .first()
    )
    assert num_sequences <= 1.005 * num_tokens / 2048 + 1
    assert pack(split_into_pieces(make_documents(spark, []))).isEmpty()
