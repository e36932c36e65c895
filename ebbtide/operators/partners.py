"""Find groups of players who regularly play together.

Two players are linked if they share enough matches, both as a count and as a fraction of each player's matches.
This is a set-similarity join, with two exact filters to avoid generating all pairs in a large match:

* Length filter: a pair is pruned if either player's total match count is below the other's required overlap.
* Prefix filter: a player who requires t shared matches can be excluded from their t - 1 largest, since a
  partner must also appear in one of the rest. Only large matches (over ``CROWDED_MATCH`` players) are skipped,
  and they are counted during verification for the few candidate pairs that still depend on them.

Connected components do not need every edge. Players linked by an identical set of large matches are connected
to one representative, so a large recurring group costs one edge per player instead of one per pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from ebbtide.functions.dates import date_literal
from ebbtide.operators.cohorts import select_project_accounts
from ebbtide.operators.components import connected_components
from ebbtide.operators.joins import (
    HotKeys,
    find_hot_keys,
    repartition_by_size,
    salted_join,
    unique_key_join,
)
from ebbtide.schemas import KEY
from ebbtide.session import checkpoint, scratch_table

MIN_SHARED_MATCHES = 5
SHARED_MATCH_DIVISOR = 20
CROWDED_MATCH = 64
_RANKING_BUCKETS = 256


def find_regular_partners(
    match_log: DataFrame,
    min_shared: int = MIN_SHARED_MATCHES,
    divisor: int = SHARED_MATCH_DIVISOR,
    *,
    spanning: bool = False,
) -> DataFrame:
    """Return pairs ``a < b`` sharing at least ``min_shared`` matches and ``1 / divisor`` of each player's matches.

    With ``spanning``, pairs from large matches may be omitted as long as connectivity is preserved.
    """
    participants = scratch_table(
        match_log.filter(f"{KEY} IS NOT NULL").select("match_id", KEY).distinct()
    )
    hot_keys = find_hot_keys(participants, KEY, "match_id")
    players = (
        participants.groupBy(KEY)
        .agg(count("*").alias("played"))
        .filter(f"played >= {min_shared}")
        .selectExpr(
            "*",
            f"greatest({min_shared}, (played + {divisor - 1}) DIV {divisor}) AS needed",
        )
    )
    eligible = unique_key_join(
        participants, players, KEY, hot_keys[KEY], participants.count()
    )
    match_sizes = scratch_table(
        participants.groupBy("match_id").agg(count("*").alias("crowd"))
    )
    large_matches = checkpoint(match_sizes.filter(f"crowd > {CROWDED_MATCH}"))
    # Estimate the shuffle size as participant rows plus player pairs across the small matches.
    size = (
        match_sizes.filter(f"crowd <= {CROWDED_MATCH}")
        .selectExpr("nvl(sum(crowd * (crowd + 1) DIV 2), 0)")
        .first()[0]
    )
    if large_matches.isEmpty():
        cooccurrences = _generate_cooccurrences(
            repartition_by_size(eligible, size, "match_id"), hot={}
        )
        return (
            _count_cooccurrences(cooccurrences, size)
            .filter("shared >= needed")
            .select("a", "b")
        )

    flagged = scratch_table(
        salted_join(eligible, large_matches, "match_id", "left", hot_keys["match_id"])
    )
    large_match_rows = flagged.filter("crowd IS NOT NULL")
    small_match_pairs = _generate_cooccurrences(
        repartition_by_size(flagged.filter("crowd IS NULL"), size, "match_id"), hot={}
    )

    def find_edges(match_rows: DataFrame) -> DataFrame:
        candidates = _generate_cooccurrences(
            _apply_prefix_filter(match_rows)
        ).withColumn("shared", lit(0))
        return _verify_candidates(
            _count_cooccurrences(small_match_pairs.unionByName(candidates), size),
            large_match_rows,
        )

    if not spanning:
        return find_edges(large_match_rows)
    assignments = _with_representatives(large_match_rows)
    representative_rows = salted_join(
        large_match_rows,
        assignments.filter(f"{KEY} = stand_in"),
        KEY,
        "left_semi",
        hot_keys[KEY],
    )
    star_edges = assignments.filter(f"{KEY} != stand_in").selectExpr(
        f"least({KEY}, stand_in)", f"greatest({KEY}, stand_in)"
    )
    return find_edges(representative_rows).union(star_edges).distinct()


def find_play_groups(
    match_log: DataFrame, accounts: DataFrame, churn_cutoff: date
) -> DataFrame:
    """Return each linked player with their group's id (the lowest member id), size and churned member count.

    A member counts as churned if their last login is before ``churn_cutoff``.
    """
    churned = select_project_accounts(
        accounts.filter(f"login_last_ts < {date_literal(churn_cutoff)}"),
        "true AS is_gone",
    )
    components = connected_components(
        find_regular_partners(match_log, spanning=True)
    ).withColumnRenamed("node", KEY)
    members = checkpoint(components.join(churned, KEY, "left"))
    groups = members.groupBy("component").agg(
        F.min(KEY).alias("group_id"),
        count("*").alias("group_size"),
        count("is_gone").alias("churned_members"),
    )
    return salted_join(members, groups, "component").select(
        KEY, "group_id", "group_size", "churned_members"
    )


def _generate_cooccurrences(
    participants: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return one row per match and player pair that passes the length filter."""

    def select_side(side: str) -> DataFrame:
        return participants.selectExpr(
            "match_id",
            f"{KEY} AS {side}",
            f"played AS played_{side}",
            f"needed AS needed_{side}",
        )

    return (
        salted_join(select_side("a"), select_side("b"), "match_id", hot=hot)
        .filter("a < b AND played_a >= needed_b AND played_b >= needed_a")
        .selectExpr("a", "b", "greatest(needed_a, needed_b) AS needed", "1 AS shared")
    )


def _count_cooccurrences(cooccurrences: DataFrame, size: int) -> DataFrame:
    """Count shared matches per pair, repartitioning before aggregating.

    Most pairs occur once, so map-side aggregation would fill task memory without reducing the shuffle.
    """
    return (
        repartition_by_size(cooccurrences, size, "a", "b")
        .groupBy("a", "b", "needed")
        .agg(F.sum("shared").alias("shared"))
    )


def _with_representatives(large_match_rows: DataFrame) -> DataFrame:
    """Assign a representative (``stand_in``) to each player with enough large matches to form an edge.

    Players with the same set of large matches share a representative: the one with the lowest required overlap.
    Those matches therefore link it to every player they link the others to.
    """
    fingerprint = "concat_ws(':', count(*), bit_xor(xxhash64(1, match_id)), bit_xor(xxhash64(2, match_id)))"
    players = checkpoint(
        large_match_rows.groupBy(KEY, "needed")
        .agg(count("*").alias("crowds"), expr(f"{fingerprint} AS same_crowds"))
        .filter("crowds >= needed")
    )
    representatives = players.groupBy("same_crowds").agg(
        expr(f"min(struct(needed, {KEY})).{KEY} AS stand_in")
    )
    return salted_join(players, representatives, "same_crowds").select(KEY, "stand_in")


def _apply_prefix_filter(large_match_rows: DataFrame) -> DataFrame:
    """Drop each player's ``needed - 1`` largest matches, using the same global ordering for all players.

    Equal-sized matches are ranked in hash buckets so that no single task sorts all rows of a hot player key.
    """
    bucket_cols = [KEY, "crowd", "lane"]
    bucketed = large_match_rows.withColumn(
        "lane", expr(f"pmod(xxhash64(match_id), {_RANKING_BUCKETS})")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(KEY).orderBy(desc("crowd"), "lane")
    )
    offsets = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, (running_count - col("count")).alias("earlier"))
    )
    rank = col("earlier") + row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("match_id")
    )
    # Repartition explicitly; otherwise the join would reuse the window's partitioning by player.
    return (
        bucketed.join(offsets.repartition(*bucket_cols), bucket_cols)
        .withColumn("place", rank)
        .filter("place >= needed")
    )


def _verify_candidates(candidates: DataFrame, large_match_rows: DataFrame) -> DataFrame:
    """Return the candidate pairs that meet their required overlap.

    Shared large matches are counted only for pairs that are below the threshold but could still reach it.
    """
    large_match_counts = large_match_rows.groupBy(KEY).count()
    candidates = scratch_table(candidates)
    hot_keys = find_hot_keys(candidates, "a", "b")
    unverified = candidates.filter("shared < needed")
    for side in ("a", "b"):
        unverified = salted_join(
            unverified, large_match_counts.toDF(side, "spare"), side, hot=hot_keys[side]
        )
        unverified = unverified.filter("shared + spare >= needed").drop("spare")
    participants = large_match_rows.select(KEY, "match_id")
    verified = (
        salted_join(
            unverified, participants.toDF("a", "match_id"), "a", hot=hot_keys["a"]
        )
        .join(participants.toDF("b", "match_id"), ["b", "match_id"], "left_semi")
        .groupBy("a", "b", "needed", "shared")
        .count()
        .filter("shared + count >= needed")
    )
    return (
        candidates.filter("shared >= needed")
        .select("a", "b")
        .union(verified.select("a", "b"))
    )
