"""Connected components by randomised contraction (Bögeholz et al., 2020).

Each iteration maps every node to a leader, the member of its neighbourhood with the lowest hash, and contracts
the graph to those leaders. The graph shrinks by a constant factor regardless of topology, so even a long chain
converges in a logarithmic number of iterations, and no component is ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbtide.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component`` label, given edges ``(a, b)``.

    All joins are between checkpoints, so adaptive execution splits partitions skewed by high-degree nodes.
    """
    edges = checkpoint(edges.toDF("a", "b"))
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leaders = checkpoint(_elect_leaders(edges, salt=len(leader_mappings)))
        edges = checkpoint(_contract_edges(edges, leaders))
        leader_mappings.append(leaders)

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.toDF("leader", "root"), "leader", "left"
        ).selectExpr("node", "coalesce(root, leader) AS leader")
    return labels.toDF("node", "component")


def _elect_leaders(edges: DataFrame, salt: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64({salt}, a) < xxhash64({salt}, b), a, b) AS offer",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64({salt}, offer)) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
