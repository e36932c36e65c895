import math

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from ebbtide.models.classifier import materialize_training_data
from ebbtide.operators import ordering
from ebbtide.operators.ordering import with_global_row_number
from ebbtide.operators.splitting import assign_folds, split
from ebbtide.plans.preparation import read_raw_players, train_validation_split
from tests.support import assert_rows, collect_column, table


def players(spark, num_players):
    return spark.range(num_players).selectExpr(
        "string(id) AS user_id", "int(id < 300) AS is_churned", "id AS level"
    )


def held_out(df):
    return set(collect_column(df.filter("part = 'validation'"), "user_id"))


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    values = [*range(400), *[7] * 200]
    df = table(spark, "value int", *[(value,) for value in values]).repartition(6)
    expected = [
        (value, row_number, 600)
        for row_number, value in enumerate(sorted(values, reverse=True), 1)
    ]
    assert_rows(with_global_row_number(df, desc("value")), expected)


@pytest.mark.parametrize(
    ("count", "share", "size"),
    [(0, 0.25, 0), (1, 0.25, 1), (10, 0.25, 3), (100, 0.07, 7)],
)
def test_validation_set_has_exact_size(spark, count, share, size):
    assert len(held_out(split(players(spark, count), share))) == size


def test_split_depends_only_on_seed_and_user_ids(spark, many_partitions):
    df = players(spark, 1200)
    validation_ids = held_out(split(df))
    relabeled_df = df.selectExpr(
        "user_id", "1 - is_churned AS is_churned", "-level AS level"
    ).repartition(5)
    assert held_out(split(relabeled_df)) == validation_ids
    assert 45 < len(validation_ids & held_out(split(df, seed=1))) < 105
    assert 45 < sum(int(user_id) < 300 for user_id in validation_ids) < 105


def test_skewed_key_is_split_proportionally_and_spread_across_partitions(
    spark, many_partitions
):
    duplicates_df = spark.range(2000).selectExpr(
        "'club' AS user_id", "0 AS is_churned", "1L AS level"
    )
    skewed_key_df = split(
        players(spark, 4000).union(duplicates_df).repartition(8)
    ).filter("user_id = 'club'")
    assert skewed_key_df.filter("part = 'validation'").count() == 500
    assert skewed_key_df.select(spark_partition_id()).distinct().count() > 1


def test_train_validation_split_preserves_all_rows(spark, rough_dir):
    split_df = train_validation_split(spark, rough_dir)
    raw_df = read_raw_players(spark, rough_dir)
    assert_rows(split_df.drop("part"), raw_df.select("user_id", "is_churned"))
    assert split_df.filter("part = 'validation'").count() == math.ceil(
        raw_df.count() / 4
    )


def test_assign_folds_keeps_each_player_in_one_fold(spark):
    folds_df = assign_folds(
        players(spark, 2000).union(players(spark, 2000).withColumn("level", lit(0))), 4
    )
    fold_sizes = dict(
        folds_df.select("user_id", "fold").distinct().groupBy("fold").count().collect()
    )
    assert (
        sorted(fold_sizes) == [1, 2, 3, 4]
        and sum(fold_sizes.values()) == 2000
        and min(fold_sizes.values()) > 400
    )


def test_wide_rows_are_packed_for_sorting_and_restored_unchanged(spark, monkeypatch):
    column_counts = []
    original_checkpoint = ordering.checkpoint

    def checkpoint_spy(df):
        column_counts.append(len(df.columns))
        return original_checkpoint(df)

    monkeypatch.setattr(ordering, "checkpoint", checkpoint_spy)
    features = [f"nullif(id * {i}D, 6D) AS x{i}" for i in range(30)]
    df = spark.range(20).selectExpr(
        "string(id) AS user_id", *features, "'M' AS gender", "int(id % 2) AS is_churned"
    )
    for result_df in (
        ordering.shuffle_players(df, 42).drop("position"),
        materialize_training_data(df),
    ):
        assert result_df.dtypes == df.dtypes
        assert_rows(result_df, df)
    assert len(column_counts) == 2 and max(column_counts) < 10
