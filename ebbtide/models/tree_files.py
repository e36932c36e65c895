"""Export of boosted trees to MLlib's model format, for scoring, persistence and feature importances."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from ebbtide.models.boosting import Node, Tree
from ebbtide.session import resolve_run_folder, create_small_dataframe
from ebbtide.sources.files import write_bytes

_NODES_SCHEMA = """treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>,
    rawCount bigint, gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    num_features: int,
    estimator: GBTClassifier,
) -> GBTClassificationModel:
    """Write the trees in MLlib's format and load them as a model with the estimator's params and column names."""
    folder = resolve_run_folder(spark)

    def build_metadata(class_name: str, params: dict, **extra: int) -> str:
        header = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": version,
            "uid": f"trees_{uuid.uuid4().hex}",
        }
        content = {
            "class": f"org.apache.spark.ml.{class_name}",
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(header | content | extra)

    version = spark.version
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        params,
        numFeatures=num_features,
        numTrees=len(trees),
    )
    tree_metadata = [
        (
            tree_id,
            build_metadata(
                "regression.DecisionTreeRegressionModel", {"impurity": "variance"}
            ),
            tree.weight,
        )
        for tree_id, tree in enumerate(trees)
    ]
    nodes = [
        (tree_id, _to_node_record(*node))
        for tree_id, tree in enumerate(trees)
        for node in enumerate(tree.nodes)
    ]
    write_bytes(spark, f"{folder}/metadata/part-00000", model_metadata.encode())
    tables = {
        "treesMetadata": (tree_metadata, "treeID int, metadata string, weights double"),
        "data": (nodes, _NODES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        create_small_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            f"{folder}/{name}"
        )
    return GBTClassificationModel.load(folder)


def _to_node_record(node_id: int, node: Node) -> tuple:
    children = (node.child, node.child + 1) if node.child else (-1, -1)
    split = (node.feature, [node.threshold] if node.child else [], -1)
    return (
        node_id,
        node.mean,
        node.variance,
        node.sums,
        int(node.sums[0]),
        node.gain,
        *children,
        split,
    )
