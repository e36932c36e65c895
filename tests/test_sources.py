from pathlib import Path

import pytest

from ebbtide.plans.warehouse import warehouse_query
from ebbtide.schemas import parse_schema
from ebbtide.sources.csv_files import (
    csv_path,
    read_csv,
    read_dataset_csv,
    write_csv,
    write_predictions,
)
from ebbtide.sources.staging import StagingArea
from ebbtide.sources.tables import PartitionedTable, VersionedTable
from tests.support import assert_rows, collect_column, data_files, table


def test_csv_round_trip_preserves_special_characters(spark, out_dir):
    # Synthetic edge cases that CSV readers and writers often corrupt.
    texts = ["a;b", '"', 'say "hi"', "\\", '\\"', "x\ny", "x\r\ny", "x\ry", "\n", "\r"]
    texts += [" pad ", "#1", "😀", "\0a", "é" * 70_000]
    null_tokens = ["", "\\N", "None", "NULL", "NA", "NaN", None]
    schema = "text string, id bigint, at timestamp_ntz, share double"
    other_values = (2**63 - 1, "09-01 10:00:00.000001", 0.1 + 0.2)
    write_csv(table(spark, schema, ("replaced",)), out_dir, "notes")
    path = write_csv(
        table(spark, schema, *[(text, *other_values) for text in texts + null_tokens]),
        out_dir,
        "notes",
    )
    expected_df = table(
        spark,
        schema,
        *[(text, *other_values) for text in texts + [None] * len(null_tokens)],
    )
    assert_rows(read_csv(spark, path, parse_schema(schema)), expected_df)


def test_export_dialect(spark, out_dir):
    df = table(spark, "user_id string, prediction int", ("007", None))
    (export_file,) = data_files(write_csv(df, out_dir, "rows"))
    (predictions_file,) = data_files(write_predictions(df.fillna(1), out_dir))
    assert export_file.read_text() == "user_id;prediction\n007;\\N\n"
    assert predictions_file.read_text() == "007;1\n"


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    path = tmp_path / "dataset.csv"
    path.write_text(
        "user_id;gender;level\r\n"
        + "".join(f'{n};"M;F";{n}\r\n' for n in range(500_000))
    )
    df = read_dataset_csv(spark, str(path)).selectExpr(
        "level", "spark_partition_id() AS task"
    )
    assert_rows(
        df.selectExpr("count(DISTINCT level)", "count(DISTINCT task) > 1"),
        [(500_000, True)],
    )
    path.write_text('user_id;gender;level\n1;"M\nF";2\n')
    assert_rows(read_dataset_csv(spark, str(path)), [("1", "M\nF", 2.0)])


def test_csv_path_rejects_path_traversal():
    with pytest.raises(ValueError, match="not a table name"):
        csv_path("exports", "../accounts")


def test_export_does_not_overwrite_unrelated_file(spark, tmp_path):
    existing_file = tmp_path / "sample.csv"
    existing_file.write_text("user_id\n1\n")
    with pytest.raises(FileExistsError, match="not an earlier output"):
        write_csv(table(spark, "sample"), str(tmp_path), "sample")
    assert existing_file.is_file()


def test_query_parameters_are_bound_on_a_catalog_table(spark):
    table(spark, "name string", ("it's",), ("other",)).write.saveAsTable(
        "default.clans"
    )
    query = "SELECT name FROM clans WHERE name = :name"
    result_df = warehouse_query(
        spark,
        "catalog:default",
        text=query,
        tables=["clans"],
        parameters={"name": "it's"},
    )
    assert collect_column(result_df, "name") == ["it's"]


def test_staging_table_lifecycle(spark, out_dir):
    staging = StagingArea(spark, out_dir)
    df = table(
        spark,
        "user_id bigint, reports_amt int, log_dt date",
        (1, 2, "05-01"),
        (1, 3, "05-02"),
    )
    staging.create("reports")
    assert staging.audit("reports") == (0, 0)
    staging.append("reports", df)
    initial_files = data_files(out_dir)
    staging.create("reports")
    staging.append("reports", df)
    assert staging.audit("reports") == (4, 1)
    assert initial_files < data_files(out_dir)
    staging.truncate("reports")
    truncated_df = spark.read.parquet(staging.path("reports"))
    assert truncated_df.isEmpty()
    assert truncated_df.dtypes == [
        ("log_dt", "date"),
        ("user_id", "string"),
        ("reports_amt", "bigint"),
    ]


def test_versioned_table_ignores_uncommitted_version(spark, out_dir):
    versioned_table = VersionedTable(spark, out_dir)
    versioned_table.write(table(spark, "n int", (1,)))
    Path(out_dir, "v00000002").mkdir()
    assert collect_column(versioned_table.read(), "n") == [1]
    versioned_table.write(versioned_table.read().selectExpr("n + 1 AS n"))
    assert collect_column(versioned_table.read(), "n") == [2]


def test_merge_is_applied_exactly_once_after_publish_failure(
    spark, out_dir, monkeypatch
):
    schema = "log_dt date, n int"
    counts_table = PartitionedTable(spark, out_dir, parse_schema(schema), "log_dt")
    first_df = table(spark, schema, ("05-01", 1), ("05-02", 2))
    second_df = table(spark, schema, ("05-02", 3))
    counts_table.merge(0, first_df, first_df.union)
    unaffected_files = data_files(f"{out_dir}/log_dt=2019-05-01")

    def truncate_partition_and_fail(_):
        counts_table.replace_partition("2019-05-02", second_df.limit(0))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(counts_table, "replace_partitions", truncate_partition_and_fail)
        counts_table.merge(1, second_df, second_df.union)
    counts_table.merge(1, second_df, second_df.union)
    counts_table.merge(1, second_df, second_df.union)

    assert_rows(counts_table.read(), first_df.union(second_df))
    assert data_files(f"{out_dir}/log_dt=2019-05-01") == unaffected_files
