import zlib
from collections import Counter, defaultdict

import pytest

from ebbtide.llm.queries import shard_manifest
from ebbtide.llm.sharding import (
    assign_shards,
    equal_shards,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_clashing_columns,
)
from tests.support import collect_column


@pytest.fixture
def keys(spark):
    return spark.range(40_000).toDF("doc_id")


def assert_gapless(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(keys):
    sizes = Counter(
        collect_column(
            keys.select(shard_for_key("doc_id", {0: 1, 1: 2, 7: 5}).alias("shard")),
            "shard",
        )
    )
    assert sizes == pytest.approx({0: 5_000, 1: 10_000, 7: 25_000}, rel=0.04)


def test_resharding_moves_records_only_to_or_from_changed_shard(keys):
    moves_df = find_shard_moves(keys, equal_shards(16), equal_shards(17))
    assert Counter(collect_column(moves_df, "to_shard")) == pytest.approx(
        {16: 40_000 / 17}, rel=0.08
    )
    assert set(
        collect_column(
            find_shard_moves(keys, equal_shards(4), {0: 1, 1: 1, 3: 1}), "from_shard"
        )
    ) == {2}
    assert set(
        collect_column(
            find_shard_moves(keys, equal_shards(3), {0: 1, 1: 3, 2: 1}), "to_shard"
        )
    ) == {1}


def test_shard_and_slot_are_independent_of_input_order(keys, many_partitions):
    first_df, second_df = (
        assign_shards(df, equal_shards(3)) for df in (keys, keys.repartition(5))
    )
    assert collect_by_id(first_df, "shard", "slot") == collect_by_id(
        second_df, "shard", "slot"
    )


def test_preserves_rows_with_null_and_duplicate_keys(spark, many_partitions):
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, *["copy"] * 50], [None, None, *range(6), *[9] * 50]
    )
    rows = assign_shards(with_clashing_columns(docs), equal_shards(4)).collect()
    assert len(rows) == 58 and len({(row.doc_id, row.shard) for row in rows}) == 8
    assert {row.position for row in rows} == {"extra"}
    assert_gapless(rows)
    assert assign_shards(make_documents(spark, []), equal_shards(4)).isEmpty()


def test_written_shards_match_assignments(spark, keys, out_dir):
    write_shards(keys, out_dir, equal_shards(3))
    assert collect_by_id(spark.read.parquet(out_dir), "shard") == collect_by_id(
        assign_shards(keys, equal_shards(3)), "shard"
    )
    with pytest.raises(ValueError, match="positive"):
        write_shards(keys, out_dir, {0: 0})


def test_manifest_describes_every_document(spark, small_dir):
    texts = collect_by_id(spark.read.parquet(f"{small_dir}/documents.parquet"), "text")
    manifest = shard_manifest(spark, small_dir)
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert collect_by_id(manifest, "size", "text_crc32") == expected
    assert manifest.filter("grown_shard NOT IN (shard, 16)").isEmpty()
    assert_gapless(manifest.collect())
