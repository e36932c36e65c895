import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from ebbtide.operators import partners
from ebbtide.operators.components import connected_components
from tests.support import assert_rows, collect_column, table


@pytest.mark.parametrize("crowded_match", [3, 64])
def test_regular_partners_match_brute_force(
    spark, monkeypatch, either_join, crowded_match
):
    monkeypatch.setattr(partners, "CROWDED_MATCH", crowded_match)
    rng = random.Random(11)
    weights = [1 / (1 + player) for player in range(40)]
    rosters = [
        rng.choices(range(40), weights, k=rng.choice([2, 3, 3, 9])) for _ in range(400)
    ]
    player_matches = defaultdict(set)
    for match, roster in enumerate(rosters):
        for player in roster:
            player_matches[player].add(match)
    expected = [
        (a, b)
        for a, b in combinations(sorted(player_matches), 2)
        if len(player_matches[a] & player_matches[b])
        >= max(5, len(player_matches[a]) / 20, len(player_matches[b]) / 20)
    ]
    participants = [
        (match, player)
        for match, roster in enumerate(rosters)
        for player in [*roster, None]
    ]
    assert 20 < len(expected) < 300
    assert_rows(
        partners.find_regular_partners(table(spark, "match_log", *participants)),
        expected,
    )


def test_match_with_all_players_is_not_expanded_into_pairs(spark):
    players_df = spark.range(100_000).selectExpr("id AS user_id")
    duels_df = players_df.selectExpr(
        "user_id", "explode(sequence(1, 4)) AS n"
    ).selectExpr("user_id DIV 2 * 4 + n", "user_id")
    participants_df = players_df.selectExpr("0L AS match_id", "user_id").union(duels_df)
    edges_df = partners.find_regular_partners(participants_df)
    assert_rows(
        edges_df.selectExpr("count(*)", "count_if(b = a + 1)"), [(50_000, 50_000)]
    )


def test_cooccurrences_per_task_are_bounded(spark):
    players_df = spark.range(50_000).selectExpr(
        "id AS user_id", "explode(sequence(0, 4)) AS n"
    )
    edges_df = partners.find_regular_partners(
        players_df.selectExpr("user_id DIV 50 * 5 + n AS match_id", "user_id")
    )
    partition_sizes = collect_column(
        edges_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes) == 50_000 * 49 // 2 and 5 * max(partition_sizes) <= 500_000
    )


def reference_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(components, key=min)


def test_spanning_edges_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr(partners, "CROWDED_MATCH", 3)
    rng = random.Random(4)
    schedules = [rng.sample(range(24), rng.randint(4, 8)) for _ in range(25)]
    participants = [
        (match, player) for player in range(100) for match in rng.choice(schedules)
    ]
    participants += [
        (1000 * (player + 1) + solo, player)
        for player in range(0, 100, 4)
        for solo in range(110)
    ]
    participants += [
        (-1 - duel, player)
        for duel in range(60)
        for player in rng.sample(range(100), 2)
    ]
    matches_df = table(spark, "match_log", *participants)
    all_edges, spanning_edges = (
        set(partners.find_regular_partners(matches_df, spanning=flag).collect())
        for flag in (False, True)
    )
    assert spanning_edges < all_edges
    assert (
        reference_components(spanning_edges) == reference_components(all_edges)
        and len(reference_components(all_edges)) > 3
    )


def test_spanning_edge_count_is_linear_for_large_clique(spark):
    participants_df = spark.range(100_000).selectExpr(
        "explode(sequence(1L, 6L)) AS match_id", "id AS user_id"
    )
    edges_df = partners.find_regular_partners(participants_df, spanning=True)
    assert_rows(edges_df.selectExpr("count(*)", "max(a)"), [(99_999, 0)])


def test_connected_components_of_long_path_star_and_single_edge(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        table(spark, "a bigint, b bigint", *edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2},
        set(range(301)),
        set(range(1000, 1200)),
    ]
