"""Exact and approximate k-nearest-neighbour search by Euclidean distance, without a cross join.

A k-d tree partitions the points into regions of bounded size. Each query first searches its own region, which
gives an upper bound on the distance to its true neighbours. The query is then shuffled only to the other
regions within that radius. Inside a region, a second tree applies the same pruning to small blocks of points,
and NumPy computes the distances.

Points and queries have ``owner`` and ``vector`` columns and must be unique on that pair. An owner may have
multiple vectors; the distance between two owners is the minimum over all pairs of their vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from ebbtide.config import EXACT_SEARCH_FACTOR
from ebbtide.operators.joins import MAX_BROADCAST_ROWS, salted_join
from ebbtide.operators.kd_tree import ROOT, KdTree
from ebbtide.session import checkpoint, ship_package, create_small_dataframe

# Maximum number of points per task, and the approximate limit on queries per task.
REGION_ROWS = 65_536
BLOCK_ROWS = 64

# Regions more than half the search radius away rarely contain a true neighbour, because it would have to
# lie almost directly in the direction of that region.
APPROXIMATE_RADIUS_FACTOR = 0.5

_MIN_REGIONS = 4
_SAMPLE_ROWS = 4_096
_SAMPLE_ROWS_PER_REGION = 32
_QUERY_BATCH_SIZE = 8_192
_RELATIVE_ERROR = 1e-12


class NeighbourIndex:
    """A spatially partitioned index for finding an owner's ``k`` nearest neighbours, excluding itself.

    Each pass adds several tree levels until no region is oversized. The tree stores three numbers per region.
    """

    def __init__(self, points: DataFrame, k: int, region_rows: int = REGION_ROWS):
        ship_package(points.sparkSession)
        self.k = k
        self._region_rows = region_rows
        self._tree = KdTree()
        # Among owners with an identical vector, only the k + 1 lowest IDs can appear in a result.
        # Partition by the hash first, because comparing full vectors during the sort is very slow.
        row_number = F.row_number().over(
            Window.partitionBy(xxhash64("vector"), "vector").orderBy("owner")
        )
        eligible = points.withColumn("place", row_number).filter(f"place <= {k + 1}")
        self._points = checkpoint(
            eligible.selectExpr("owner", "vector", f"{ROOT} AS region")
        )

        self.region_sizes = {ROOT: self._points.count()}
        limit = max(k + 1, min(region_rows, self.region_sizes[ROOT] // _MIN_REGIONS))
        while self._split(
            {
                region: size
                for region, size in self.region_sizes.items()
                if size > limit
            },
            limit,
        ):
            self._points = self._visits(self._points)
            self.region_sizes = dict(self._points.groupBy("region").count().collect())

    def search(
        self, queries: DataFrame, radius_factor: float = EXACT_SEARCH_FACTOR
    ) -> DataFrame:
        """Return each query owner's nearest neighbours as ``neighbour``, ``distance`` and a 1-based ``rank``.

        Ties are broken by lowest neighbour ID. Regardless of ``radius_factor``, each owner gets k rows as long
        as k other owners exist.
        """
        if not 0 < radius_factor <= 1:
            raise ValueError(
                f"the reach must be above 0 and at most 1, got {radius_factor}"
            )
        local = checkpoint(self._compare(self._visits(queries)))
        pending = local.filter("vector IS NOT NULL").select("owner", "vector", "radius")
        matches = local.unionByName(
            self._compare(self._visits(pending, radius_factor))
        ).filter("neighbour IS NOT NULL")

        rank = F.row_number().over(
            Window.partitionBy("owner").orderBy("distance", "neighbour")
        )
        pairs = matches.groupBy("owner", "neighbour").agg(
            F.min("distance").alias("distance")
        )
        return pairs.withColumn("rank", rank).filter(f"rank <= {self.k}")

    def _split(self, oversized_regions: Mapping[int, int], limit: int) -> bool:
        """Split oversized regions with subtrees fitted on bounded samples. Return whether any region was split."""
        if not oversized_regions:
            return False

        def fit_subtree(sample: pa.Table) -> pa.Table:
            sample_fraction = min(1, len(sample) / sample["size"][0].as_py())
            leaf_size = (
                limit
                if sample_fraction == 1
                else max(_SAMPLE_ROWS_PER_REGION, 0.7 * sample_fraction * limit)
            )
            splits = KdTree.fit(
                _to_matrix(sample.sort_by("draw")["vector"]), leaf_size
            ).splits
            region = sample["region"][0].as_py()
            return pa.Table.from_pylist(
                [
                    dict(split._asdict(), region=region, node=n)
                    for n, split in splits.items()
                ]
            )

        sampled = (
            self._points.join(self._per_region(oversized_regions, "size"), "region")
            .selectExpr("*", f"xxhash64(vector, region) / {2**64}D + 0.5 AS draw")
            .filter(f"draw * size <= {_SAMPLE_ROWS}")
            .groupBy("region")
        )
        schema = "region long, node long, axis long, cut double, child long"
        splits = sorted(sampled.applyInArrow(fit_subtree, schema).collect())
        for region, region_splits in groupby(splits, lambda split: split.region):
            self._tree.graft(region, [split[1:] for split in region_splits])
        return bool(splits)

    def _visits(self, df: DataFrame, radius_factor: float | None = None) -> DataFrame:
        """Assign each row to the ``region`` that contains it.

        If ``radius_factor`` is set, instead emit one row for every other region within ``radius_factor * radius``.
        """
        if radius_factor is None:
            df = df.selectExpr("owner", "vector", "double('inf') AS radius")
        tree = df.sparkSession.sparkContext.broadcast(self._tree)
        schema = df.selectExpr("*", "array(int(NULL)) AS regions").schema
        routed = checkpoint(
            df.mapInArrow(
                lambda batches: _route_to_regions(batches, tree.value, radius_factor),
                schema,
            )
        )
        return routed.selectExpr("* EXCEPT (regions)", "explode(regions) AS region")

    def _compare(self, routed: DataFrame) -> DataFrame:
        """Search the regions that the queries were routed to.

        Hot regions are salted: their queries are hashed into buckets (``lane``) and their points replicated to each.
        """
        query_counts = routed.groupBy("region").count().collect()
        salts = self._per_region(
            {region: math.ceil(n / self._region_rows) for region, n in query_counts},
            "lanes",
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        columns = [f"{name} AS {name}" for name in ("owner", "vector", "region")]
        queries = routed.join(salts, "region").selectExpr(
            *columns, "radius", "pmod(hash(owner, vector), lanes) AS lane"
        )
        points = self._points.join(salts, "region").selectExpr(
            *columns, "explode(sequence(0, lanes - 1)) AS lane"
        )
        owner_type = routed.schema["owner"].dataType.simpleString()
        k = self.k
        return (
            queries.groupBy("region", "lane")
            .cogroup(points.groupBy("region", "lane"))
            .applyInArrow(
                lambda left, right: _search_region(left, right, k),
                f"owner {owner_type}, neighbour {owner_type}, distance double, vector array<double>, radius double",
            )
        )

    def _per_region(self, values: Mapping[int, int], name: str) -> DataFrame:
        lookup = create_small_dataframe(
            self._points.sparkSession, values.items(), f"region int, {name} long"
        )
        return broadcast(lookup) if len(values) <= MAX_BROADCAST_ROWS else lookup


def approximate_neighbours(
    points: DataFrame, k: int, radius_factor: float = APPROXIMATE_RADIUS_FACTOR
) -> DataFrame:
    """Return each owner's k approximate nearest neighbours, with high recall and exact distances.

    A reduced search radius may cover only one of an owner's vectors and so overestimate a distance. Any
    owners that could be affected are recomputed with an exact search.
    """
    points = checkpoint(points.distinct())
    index = NeighbourIndex(points, k)
    approx_results = checkpoint(index.search(points, radius_factor))
    multi_vector_owners = (
        points.groupBy("owner").count().filter("count > 1").select("owner")
    )
    multi_vector_matches = salted_join(
        approx_results, multi_vector_owners.toDF("neighbour"), "neighbour", "left_semi"
    )
    affected_owners = checkpoint(
        multi_vector_owners.union(multi_vector_matches.select("owner")).distinct()
    )
    if affected_owners.isEmpty():
        return approx_results
    exact_results = index.search(
        checkpoint(salted_join(points, affected_owners, "owner", "left_semi"))
    )
    return approx_results.join(affected_owners, "owner", "left_anti").unionByName(
        exact_results
    )


class RegionSearch:
    """In-memory k-NN search within one region, excluding each query's own owner.

    Owners are encoded as order-preserving integers.
    """

    def __init__(
        self, vectors: np.ndarray, owners: np.ndarray, radii: np.ndarray, k: int
    ):
        self.vectors = vectors
        self.owners = owners
        self.radii = radii.copy()
        self.k = k
        self.distances = np.full((len(owners), k), np.inf)
        self.neighbours = np.tile(np.arange(-k, 0), (len(owners), 1))
        self.comparisons = 0

    def run(self, points: np.ndarray, owners: np.ndarray) -> None:
        """Search each query's own block, then the other blocks within its radius. Points must be sorted by owner."""
        tree = KdTree.fit(points, BLOCK_ROWS)
        blocks = dict(tree.homes(points))
        for assignments in (
            tree.homes(self.vectors),
            tree.surroundings(self.vectors, self.radii),
        ):
            for leaf, rows in assignments:
                for start in range(0, len(rows), _QUERY_BATCH_SIZE):
                    self._compare(
                        rows[start : start + _QUERY_BATCH_SIZE],
                        points[blocks[leaf]],
                        owners[blocks[leaf]],
                    )

    def _compare(
        self, rows: np.ndarray, points: np.ndarray, owners: np.ndarray
    ) -> None:
        """Select top-k candidates using a matrix product, then compute their exact distances."""
        vectors = self.vectors[rows]
        bbox_dists = np.linalg.norm(
            vectors - vectors.clip(points.min(axis=0), points.max(axis=0)), axis=1
        )
        in_radius = bbox_dists <= self.radii[rows] * (1 + _RELATIVE_ERROR)
        if not in_radius.any():
            return
        rows = rows[in_radius]
        vectors = vectors[in_radius]
        self.comparisons += len(rows) * len(points)
        sq_norms = np.square(vectors).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        sq_dists = sq_norms - 2 * vectors @ points.T
        tolerance = _RELATIVE_ERROR * sq_norms
        is_other = self.owners[rows, None] != owners
        sq_bounds = np.square(self.radii[rows])
        owner_offsets = np.flatnonzero(np.diff(owners, prepend=-1))
        if np.isinf(sq_bounds).any() and len(owner_offsets) > self.k:
            owner_minima = np.minimum.reduceat(
                np.where(is_other, sq_dists + tolerance, np.inf), owner_offsets, axis=1
            )
            sq_bounds = np.minimum(
                sq_bounds, np.partition(owner_minima, self.k - 1, axis=1)[:, self.k - 1]
            )
        q_idx, p_idx = np.nonzero(
            is_other & (sq_dists - tolerance <= sq_bounds[:, None])
        )
        self._keep_nearest(
            rows[q_idx],
            owners[p_idx],
            np.linalg.norm(vectors[q_idx] - points[p_idx], axis=1),
        )

    def _keep_nearest(
        self, rows: np.ndarray, neighbours: np.ndarray, distances: np.ndarray
    ) -> None:
        unique_rows = np.unique(rows)
        rows = np.concatenate((rows, np.repeat(unique_rows, self.k)))
        neighbours = np.concatenate((neighbours, self.neighbours[unique_rows].ravel()))
        distances = np.concatenate((distances, self.distances[unique_rows].ravel()))
        order = np.lexsort((neighbours, distances, rows))
        _, closest_per_pair = np.unique(
            ((rows << 32) + neighbours)[order], return_index=True
        )
        order = order[np.sort(closest_per_pair)]
        top_k = order[
            np.searchsorted(rows[order], unique_rows)[:, None] + np.arange(self.k)
        ]
        self.neighbours[unique_rows], self.distances[unique_rows] = (
            neighbours[top_k],
            distances[top_k],
        )
        self.radii[unique_rows] = np.minimum(
            self.radii[unique_rows], self.distances[unique_rows, -1]
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _route_to_regions(
    batches: Iterator[pa.RecordBatch], tree: KdTree, radius_factor: float | None
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = _to_matrix(batch["vector"])
        radii = batch["radius"].to_numpy()
        routes = (
            tree.homes(vectors)
            if radius_factor is None
            else tree.surroundings(vectors, radius_factor * radii)
        )
        rows, regions = np.hstack(
            [
                np.empty((2, 0), int),
                *([idx, np.full_like(idx, leaf)] for leaf, idx in routes),
            ]
        )
        offsets = (
            np.bincount(rows + 1, minlength=len(batch) + 1).cumsum().astype(np.int32)
        )
        regions_by_row = regions[rows.argsort()].astype(np.int32)
        yield batch.append_column(
            "regions", pa.ListArray.from_arrays(offsets, regions_by_row)
        )


def _search_region(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Return a region's neighbour pairs, followed by the vector and updated radius of each unbounded query."""
    points = points.sort_by("owner")
    owners = np.concatenate([table["owner"].to_numpy() for table in (queries, points)])
    owner_ids, owner_codes = np.unique(owners, return_inverse=True)
    radii = queries["radius"].to_numpy()
    search = RegionSearch(
        _to_matrix(queries["vector"]), owner_codes[: len(queries)], radii, k
    )
    search.run(_to_matrix(points["vector"]), owner_codes[len(queries) :])

    rows, ranks = np.nonzero(search.neighbours >= 0)
    neighbours = pa.array(
        owner_ids[search.neighbours[rows, ranks]], points["owner"].type
    )
    pairs = {
        "owner": queries["owner"].take(rows),
        "neighbour": neighbours,
        "distance": search.distances[rows, ranks],
    }
    vectors = queries["vector"].cast(pa.list_(pa.float64()))
    updated_queries = pa.table(
        {"owner": queries["owner"], "vector": vectors, "radius": search.radii}
    )
    return pa.concat_tables(
        [pa.table(pairs), updated_queries.filter(np.isinf(radii))],
        promote_options="default",
    )
