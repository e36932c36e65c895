from pathlib import Path

from ebbtide.schemas import parse_schema
from ebbtide.sources.segments import SEGMENTS_PER_MERGE, PlayerTable, SegmentLog
from tests.support import assert_rows, data_files, table

SCHEMA = "user_id bigint, n bigint"


def test_upsert_replaces_player_rows_and_is_idempotent_per_batch(spark, out_dir):
    player_table = PlayerTable(spark, out_dir, parse_schema(SCHEMA))
    assert_rows(player_table.rows(), [])
    player_table.upsert(0, table(spark, SCHEMA, (1, 0), (1, 1), (2, 0)))
    Path(out_dir, "0000000001-0000000001").mkdir()
    assert_rows(player_table.rows(), [(1, 0), (1, 1), (2, 0)])
    player_table.upsert(1, table(spark, SCHEMA, (1, 5), (3, 5)))
    player_table.upsert(1, table(spark, SCHEMA, (2, 9)))
    assert_rows(player_table.rows(), [(1, 5), (2, 0), (3, 5)])


def test_small_segments_are_compacted_without_rewriting_large_segment(spark, out_dir):
    player_table = PlayerTable(spark, out_dir, parse_schema(SCHEMA))
    player_table.upsert(0, spark.range(200_000).selectExpr("id AS user_id", "0 AS n"))
    initial_files = data_files(out_dir)
    for batch_id in range(1, SEGMENTS_PER_MERGE + 1):
        player_table.upsert(
            batch_id, table(spark, SCHEMA, (0, batch_id), (batch_id, 1))
        )
    assert (
        initial_files < data_files(out_dir)
        and len(player_table.superseded()) == SEGMENTS_PER_MERGE
    )
    assert (
        spark.read.parquet(*map(str, data_files(out_dir) - initial_files)).count()
        == 3 * SEGMENTS_PER_MERGE + 1
    )
    assert_rows(
        player_table.rows().selectExpr("count(*)", "sum(n)"),
        [(200_000, 2 * SEGMENTS_PER_MERGE)],
    )


def test_lookup_avoids_full_scan_of_large_segment(spark, out_dir):
    segment_log = SegmentLog(spark, out_dir, parse_schema(SCHEMA), "user_id")
    segment_log.append(
        0, spark.range(3_000_000).selectExpr("id AS user_id", "-id AS n")
    )
    for keys in ([5, 2_900_000], range(1_000_000, 1_002_000)):
        keys_df = table(spark, "user_id bigint", *zip(keys))
        assert_rows(segment_log.lookup(keys_df), [(key, -key) for key in keys])
        scanned_df = segment_log.around(keys_df)
        scanned_df.collect()
        scan_node = (
            scanned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        assert scan_node.metrics().apply("numOutputRows").value() < 500_000
