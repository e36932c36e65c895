import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from ebbtide.llm.prefix_doubling import (
    OFFSET_BITS,
    _find_hot_tile_keys,
    find_repeated_positions,
)
from ebbtide.llm.queries import repeated_bytes
from ebbtide.llm.repeats import remove_repeats, find_repeated_spans
from ebbtide.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_text,
    generate_text,
    with_clashing_columns,
)


def brute_force_repeats(texts, width):
    """Return each text's repeated spans and remaining bytes by counting every ``width``-byte window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + width]
        for data in encoded
        for offset in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        is_repeated = np.zeros(len(data), bool)
        for offset in range(len(data) - width + 1):
            if counts[data[offset : offset + width]] > 1:
                is_repeated[offset : offset + width] = True
        boundaries = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(data, np.uint8)[~is_repeated].tobytes(),
            )
        )
    return results


def make_passages(spark, passages):
    rows = [(index << OFFSET_BITS, data) for index, data in enumerate(passages)]
    return create_small_dataframe(spark, rows, "position long, bytes binary")


def assert_ranks_are_lowest_equal_positions(spark, passages, width, first_length):
    positions_by_window = {}
    for index, data in enumerate(passages):
        for offset in range(len(data) - width + 1):
            positions_by_window.setdefault(data[offset : offset + width], []).append(
                (index << OFFSET_BITS) + offset
            )
    expected = sorted(
        (position, positions[0])
        for positions in positions_by_window.values()
        if len(positions) > 1
        for position in positions
    )
    actual = find_repeated_positions(
        make_passages(spark, passages), width, first_length
    ).collect()
    assert (
        sorted(
            (position + i, rank + i)
            for position, size, rank in actual
            for i in range(size)
        )
        == expected
    )


def test_prefix_doubling_from_single_bytes_ranks_every_repeated_position(
    spark, many_partitions
):
    rng = random.Random(1)
    passages = [bytes(rng.choices(b"ab", k=size)) for size in (0, 5, 11, 300, 700)] + [
        b"c" * 600,
        b"de" * 40,
    ]
    assert_ranks_are_lowest_equal_positions(spark, passages, width=11, first_length=1)


def test_ranks_prefixes_correctly_with_hot_keys(spark):
    passages = [
        f"{generate_text(n, 2)} the line that every page has {generate_text(-n, 2)}".encode()
        for n in range(3_000)
    ]
    passages.append(b"z" * 8_000)
    assert len(_find_hot_tile_keys(make_passages(spark, passages), 16))
    assert_ranks_are_lowest_equal_positions(spark, passages, width=32, first_length=16)


def test_spans_match_brute_force_on_edge_case_and_overlapping_texts(
    spark, many_partitions
):
    shared_text = generate_text(1, 90)
    long_text = generate_text(2, 6_000)
    ascii_text = generate_text(3, 90, "ab cd ef gh")
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(10 + n, 30)} {shared_text[n : 600 - 3 * n]} {generate_text(90 + n, 30)}"
            for n in range(40)
        ],
        *[long_text, long_text, mutate_text(long_text, 1, 40), long_text[9_000:30_000]],
        *[
            f"1{ascii_text[:200]}2",
            f"3{ascii_text[:200]}4",
            f"5{ascii_text[250:449]}6",
            f"7{ascii_text[250:449]}8",
        ],
        *[
            "short",
            "short",
            "q" * 200,
            "r" * 201,
            generate_text(4, 50) * 2,
            "xyz" * 100,
        ],
        *[
            generate_text(5, 60)[:150],
            generate_text(5, 60)[150:300],
            generate_text(5, 60),
        ],
    ]
    actual = collect_by_id(
        find_repeated_spans(with_clashing_columns(make_documents(spark, texts))),
        "spans",
        "kept",
    )
    assert actual == dict(enumerate(brute_force_repeats(texts, 200)))


def test_repeated_bytes_matches_brute_force_on_dataset(spark, tiny_dir):
    texts = collect_by_id(spark.read.parquet(f"{tiny_dir}/documents.parquet"), "text")
    expected = {
        doc_id: (
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, remaining_bytes) in zip(
            texts.items(), brute_force_repeats(texts.values(), 200)
        )
    }
    assert (
        collect_by_id(
            repeated_bytes(spark, tiny_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_removal_preserves_character_boundaries_columns_and_one_copy_of_duplicate_rows(
    spark,
):
    texts = [
        "one shared passage é!",
        "two shared passage è?",
        "delivered twice",
        "delivered twice",
        None,
    ]
    docs = with_clashing_columns(make_documents(spark, texts, [1, 2, 3, 3, 4]))
    cleaned_df = remove_repeats(docs, width=10, first_length=5)
    assert cleaned_df.columns == docs.columns
    assert collect_by_id(cleaned_df, "text") == {
        1: "one!",
        2: "two?",
        3: "delivered twice",
        4: None,
    }


def test_empty_input_returns_no_rows_and_invalid_width_raises(spark):
    assert find_repeated_spans(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="width"):
        find_repeated_spans(make_documents(spark, []), width=1)
