"""Player segmentation with k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    when,
    xxhash64,
)

from ebbtide.config import SEED
from ebbtide.functions.numbers import double_array
from ebbtide.schemas import KEY, LABEL
from ebbtide.session import checkpoint

NUM_SEGMENTS = 6


def assign_segments(
    scaled_df: DataFrame,
    features: Sequence[str],
    num_segments: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Return each row's key, label, ``point`` and ``segment``. No segment is empty, given enough distinct points."""
    points_df = checkpoint(
        scaled_df.selectExpr(KEY, LABEL, f"{double_array(features)} AS point")
    )
    # MLlib fails unless initialization finds k distinct centroids; each init step finds at least one.
    k = points_df.select(xxhash64("point")).distinct().limit(num_segments).count()
    if k < 2:
        return points_df.withColumn("segment", lit(0))
    vectors_df = points_df.withColumn("features", array_to_vector("point"))
    model = KMeans(
        predictionCol="segment", k=k, initSteps=k, maxIter=60, tol=0.01, seed=seed
    ).fit(vectors_df)
    clustered_df = model.transform(vectors_df).drop("features")
    num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
    return (
        clustered_df
        if num_non_empty == num_segments
        else fill_empty_segments(clustered_df, num_segments)
    )


def fill_empty_segments(df: DataFrame, num_segments: int) -> DataFrame:
    """Fill each empty segment with the point farthest from its centroid, among segments with 2+ distinct points."""
    non_empty = {segment for (segment,) in df.select("segment").distinct().collect()}
    for segment in sorted(set(range(num_segments)) - non_empty):
        splittable_df = (
            df.groupBy("segment")
            .agg(expr("min(point) != max(point) AS is_varied"))
            .filter("is_varied")
        )
        candidates_df = with_distance_to_centroid(df, describe_segments(df)).join(
            splittable_df, "segment"
        )
        farthest = candidates_df.orderBy(desc("sq_distance"), "point").first()
        if farthest is None:
            break
        new_segment = when(col("point") == lit(farthest.point), segment).otherwise(
            col("segment")
        )
        df = checkpoint(df.withColumn("segment", new_segment))
    return df


def describe_segments(df: DataFrame) -> DataFrame:
    """Return one row per segment with its size, churn rate and centroid."""
    return df.groupBy("segment").agg(
        count("*").alias("players"),
        avg(LABEL).alias("churn_rate"),
        vector_to_array(Summarizer.mean(array_to_vector("point"))).alias("centre"),
    )


def with_distance_to_centroid(df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Add ``sq_distance``, the squared Euclidean distance from each point to its segment's centroid."""
    distance_expr = "aggregate(zip_with(point, centre, (x, c) -> (x - c) * (x - c)), 0D, (total, d) -> total + d)"
    centroids_df = broadcast(segments_df.select("segment", "centre"))
    return df.join(centroids_df, "segment").selectExpr(
        *df.columns, f"{distance_expr} AS sq_distance"
    )
