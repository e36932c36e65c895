import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm.arrays import rebatch_by_key
from ebbtide.llm.frames import (
    merge_spans,
    deduplicate_by_id,
    materialize,
    stores_only_result,
)
from ebbtide.llm.minimizers import tile_windows
from ebbtide.llm.texts import WHITESPACE, Texts, iter_chunk_slices
from ebbtide.session import create_small_dataframe
from tests.llm.support import collect_by_id, make_documents

small_alphabet_texts = st.lists(
    st.none() | st.text("abAé \n\0", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(small_alphabet_texts)
def test_word_hashes_match_iff_words_match(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words(~WHITESPACE)
    expected = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    flat_words = [word for row in expected for word in row]
    assert (
        len(set(flat_words))
        == len(set(words.hashes))
        == len(set(zip(flat_words, words.hashes)))
    )


@settings(deadline=None, database=None)
@given(small_alphabet_texts, st.integers(1, 25))
def test_each_window_has_one_tile_and_duplicates_get_distinct_tiles_with_same_key(
    texts, width
):
    buffer = Texts.of(pa.array(texts, pa.string()))
    tiles_by_window, starts = defaultdict(list), []
    for tile_start, num_windows, key in zip(*tile_windows(buffer, width)):
        for start in range(tile_start, tile_start + num_windows):
            starts.append(start)
            tiles_by_window[buffer.data[start : start + width].tobytes()].append(
                (tile_start, key)
            )
    bounds = zip(buffer.offsets, buffer.offsets[1:])
    assert starts == [
        start for low, high in bounds for start in range(low, high - width + 1)
    ]
    for tiles in tiles_by_window.values():
        assert len(set(tiles)) == len(tiles) and len({key for _, key in tiles}) == 1


def test_chunks_are_bounded_and_never_split_a_text():
    column = pa.array(["ab", None, "cd", "x" * 9, "", "e"])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(column, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 3), max_size=30), st.integers(1, 5))
def test_rebatch_keeps_each_key_in_one_batch(keys, batch_size):
    table = pa.table({"key": np.sort(np.array(keys, np.int64))})
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_merges_adjacent_overlapping_nested_and_duplicate_spans(spark):
    rows = [(1, 0, 9), (1, 2, 3), (1, 9, 12), (1, 13, 15), (1, 13, 15), (2, 5, 6)]
    merged_df = merge_spans(
        create_small_dataframe(spark, rows, "doc_id long, start int, stop int")
    )
    assert collect_by_id(merged_df, "spans") == {1: [(0, 12), (13, 15)], 2: [(5, 6)]}


def test_deduplicates_rows_by_id(spark):
    docs = make_documents(
        spark, ["b", "a", "a", "c", "d"], [1, 1, 1, 2, None]
    ).selectExpr("*", "map(1, 2) AS unsortable")
    assert collect_by_id(deduplicate_by_id(docs), "text") == {1: "a", 2: "c"}


def test_step_removes_only_its_own_scratch_tables(spark):
    input_df = materialize(spark.range(3))
    scratch_files = []

    @stores_only_result
    def duplicate_rows(df):
        duplicated_df = materialize(df.union(df))
        scratch_files.extend(duplicated_df.inputFiles())
        return duplicated_df

    assert duplicate_rows(input_df).count() == 6 and input_df.count() == 3
    assert scratch_files and not any(
        Path(uri.removeprefix("file://")).exists() for uri in scratch_files
    )
