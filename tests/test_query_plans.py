"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from ebbtide.config import TRAINING_WINDOW, SampleRules
from ebbtide.operators import joins, partners
from ebbtide.plans.deliveries import read_export_files
from ebbtide.plans.extract import extract_daily_table, extract_sample
from ebbtide.plans.warehouse import warehouse_query
from ebbtide.schemas import DAILY_TABLES
from ebbtide.sources.warehouse import Warehouse
from tests.support import assert_rows, collect_column, physical_plan, table


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", DAILY_TABLES)
def test_daily_table_plans_avoid_python_udfs_and_forced_broadcasts(
    spark, tiny_dir, without_broadcasts, name
):
    plan = physical_plan(
        extract_daily_table(
            Warehouse(spark, tiny_dir), name, TRAINING_WINDOW, SampleRules()
        )
    )
    assert not re.search("Python|Arrow|Cartesian|Broadcast|SinglePartition", plan)


def test_sample_scans_each_table_once_with_predicate_pushdown(spark, tiny_dir, capsys):
    extract_sample(Warehouse(spark, tiny_dir), SampleRules()).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("ReadSchema") == 3
        and "reg_country_name" not in plan
        and "load_dt" not in plan
    )
    for predicate in (
        "EqualTo(project_id,1234)",
        "LessThan(snap_dt,2019-10-01)",
        "LessThan(log_dt,2019-10-01)",
    ):
        assert predicate in plan


def test_abusers_final_plan_scans_match_log_once(spark, tiny_dir):
    plan = physical_plan(
        extract_daily_table(
            Warehouse(spark, tiny_dir), "abusers", TRAINING_WINDOW, SampleRules()
        )
    )
    assert len(re.findall(r"FileScan parquet \[match_id#\w+,user_id", plan)) == 1


def test_list_parameter_is_pushed_down_to_scan(spark, tiny_dir, capsys):
    warehouse_query(spark, tiny_dir).explain("formatted")
    assert "In(project_id, [10,20,30])" in capsys.readouterr().out


def test_prefix_filter_distributes_skewed_player_across_partitions(
    spark, many_partitions
):
    participants_df = spark.range(90_000).selectExpr(
        "id AS match_id", "IF(id % 3 = 0, 0, id) AS user_id"
    )
    participants_df = participants_df.selectExpr("*", "99 AS crowd", "1 AS needed")
    partition_sizes = collect_column(
        partners._apply_prefix_filter(participants_df)
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 15_000


def test_delivered_lines_are_split_once_and_not_shuffled(spark, tiny_dir, capsys):
    read_export_files(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1 and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    skewed_df = table(
        spark,
        "key int, n int",
        *[(key, n) for key in (1, 2, None) for n in range(30)],
        (3, 0),
        (4, 0),
    )
    lookup_df = table(
        spark, "key int, name string", (1, "a"), (1, "b"), (3, "c"), (None, "d")
    )
    assert_rows(
        joins.salted_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("partitions", [1, 32])
def test_salted_join_distributes_duplicate_rows(
    spark, monkeypatch, without_broadcasts, many_partitions, partitions
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 500)
    skewed_df = spark.range(0, 90_000, 1, partitions).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = joins.salted_join(skewed_df, spark.range(90_000).toDF("key"), "key")
    partition_sizes = collect_column(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 22_500
