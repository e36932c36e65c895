"""Approximate maximum inner product search over an inverted file (IVF) index, scanned by ``dimension_scan``.

Centroids are fitted on a bounded sample, and each vector is assigned to the inverted list of its nearest centroid.
The lists are concatenated and split into shards of bounded size (the ``shelf`` column), so a skewed list is spread
across many tasks. A query is routed only to the shards of the lists it probes. The number of probes is calibrated
against brute-force search.

Input tables have ``vec_id`` and ``embedding`` columns; other columns are ignored. A vector is dropped if it is null
or all zeros, contains a null or non-finite component, or differs from the most common length. Rows are deduplicated
by ``vec_id``, rows with a null id are dropped, and a query never matches its own id. The result is empty if there
are no vectors or no queries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    xxhash64,
)

from ebbtide.llm.arrays import (
    Batches,
    columns,
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_runs,
)
from ebbtide.llm.dimension_scan import PAGE_ROWS, DimensionScan, Vectors
from ebbtide.llm.frames import (
    map_batches,
    deduplicate_by_id,
    materialize,
    stores_only_result,
)

_MAX_MATRIX_CELLS = 1 << 21
_MIN_SHARDS = 8
_SAMPLE_ROWS_PER_LIST = 8
_KMEANS_ITERATIONS = 10
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """``sample_values`` caps the k-means sample size (rows times dimensions). There is at most one inverted list per
    eight sampled rows. ``shelf_rows`` is the approximate limit on both the vectors and the queries in one task.
    """

    sample_values: int = 1 << 21
    block_width: int = 16
    shelf_rows: int = 8_192
    caution: float = 2.1
    seed: int = 42


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata broadcast to every task, including the centroid and size of each inverted list."""

    centroids: np.ndarray
    rotation: np.ndarray
    list_sizes: np.ndarray
    shelf_rows: int

    def probe_order(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's list ids by descending inner product with the centroid, with empty lists last."""
        return np.argsort(
            np.where(self.list_sizes > 0, -(queries @ self.centroids.T), np.inf),
            axis=1,
            kind="stable",
        )

    def shelf_of(self, list_ids: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
        return (
            lengths_to_offsets(self.list_sizes)[list_ids] + positions
        ) // self.shelf_rows


class VectorIndex:
    """IVF index of a table's valid vectors, with their normalized, rotated copies stored in column blocks."""

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        self.settings = settings
        valid_df = _filter_valid_vectors(vectors)
        most_common_dim = (
            valid_df.groupBy(F.size("vector").alias("n"))
            .count()
            .orderBy(desc("count"), "n")
            .first()
        )
        self.dimensions, self.size = most_common_dim or (1, 0)
        valid_df = valid_df.filter(F.size("vector") == self.dimensions)

        sample = valid_df.orderBy(xxhash64("vec_id")).limit(
            max(1, settings.sample_values // self.dimensions)
        )
        sample = (
            to_matrix(sample.toArrow()["vector"]) if self.size else np.zeros((1, 1))
        )
        centroids = _fit_centroids(
            sample,
            max(1, min(math.isqrt(self.size), len(sample) // _SAMPLE_ROWS_PER_LIST)),
        )
        rotation = _random_rotation(
            self.dimensions, settings.block_width, settings.seed
        )

        broadcast = vectors.sparkSession.sparkContext.broadcast
        block_fields = ", ".join(
            f"block_{i} array<float>" for i in range(len(rotation))
        )
        schema = (
            f"vec_id long, vector array<double>, list int, norm double, {block_fields}"
        )
        entries_df = materialize(
            map_batches(
                valid_df,
                _build_index_entries,
                schema,
                fitted=broadcast((centroids, rotation)),
            )
        )
        list_sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in entries_df.groupBy("list").count().collect():
            list_sizes[list_id] = size
        rows_per_shard = max(1, min(settings.shelf_rows, self.size // _MIN_SHARDS))
        self.layout = IndexLayout(centroids, rotation, list_sizes, rows_per_shard)
        self._shared_layout = broadcast(self.layout)

        position_expr = f"pmod(xxhash64(vec_id), {_long_array(list_sizes)}[list]) + {_long_array(lengths_to_offsets(list_sizes))}[list]"
        self.entries = entries_df.withColumn(
            "shelf", expr(f"({position_expr}) DIV {rows_per_shard}")
        )

    @stores_only_result
    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        recall: float = 0.97,
    ) -> DataFrame:
        """Return the top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and exact inner product ``score``.

        Ties are broken by the smaller id. If ``probes`` is omitted, it is calibrated to reach ``recall``. A query
        probes extra lists if those hold too few vectors, so it returns ``k`` rows whenever enough vectors exist.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = materialize(self._as_queries(queries))
        probes = probes or self._probes_for(queries, k, recall)
        # Scan the nearest list first to get the score threshold for pruning candidates from the other lists.
        first_pass_df = materialize(
            self._scan(queries.withColumn("bar", lit(-math.inf)), k, 0, 1)
        )
        thresholds_df = first_pass_df.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
        second_pass_df = self._scan(
            queries.join(thresholds_df, "vec_id", "left").fillna(-math.inf, ["bar"]),
            k,
            1,
            probes,
        )
        return _select_top_k(first_pass_df.union(second_pass_df), k)

    def exact_search(
        self, queries: DataFrame, k: int, sample_queries: int = 256
    ) -> DataFrame:
        """Brute-force the ``sample_queries`` queries with the lowest id hashes, including each hit's ``probe`` rank."""
        return self._exact(self._as_queries(queries), k, sample_queries)

    def measure_recall(
        self, queries: DataFrame, results_df: DataFrame, k: int
    ) -> float:
        """Return recall@k: the fraction of :meth:`exact_search` hits present in a :meth:`search` result."""
        join_keys = ["query_id", "vec_id"]
        joined_df = self.exact_search(queries, k).join(
            results_df.selectExpr(*join_keys, "1 AS hit"), join_keys, "left"
        )
        return joined_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]

    def _as_queries(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            (F.size("vector") == self.dimensions) & lit(self.size > 0)
        )

    def _exact(
        self, queries: DataFrame, k: int, sample_queries: int = 256
    ) -> DataFrame:
        sample = (
            queries.orderBy(xxhash64("vec_id", lit(self.settings.seed)))
            .limit(sample_queries)
            .toArrow()
        )
        entries_df = self.entries.select("vec_id", "vector", "list").filter(
            lit(len(sample) > 0)
        )
        search_kwargs = {"queries": sample, "layout": self._shared_layout, "k": k}
        return _select_top_k(
            map_batches(
                entries_df,
                _brute_force_search,
                f"{_RESULT_SCHEMA}, probe int",
                **search_kwargs,
            ),
            k,
        )

    def _probes_for(self, queries: DataFrame, k: int, recall: float) -> int:
        required_probes = [row.probe for row in self._exact(queries, k).collect()]
        return int(np.quantile(required_probes or [1], recall, method="higher"))

    def _scan(self, queries: DataFrame, k: int, probed: int, probes: int) -> DataFrame:
        """Scan each query's lists, skipping the first ``probed``. Hot shards are replicated per salt (``lane``)."""
        schema = "query_id long, query array<double>, bar double, shelf long, lists array<int>"
        routed_df = map_batches(
            queries,
            _route_queries,
            schema,
            layout=self._shared_layout,
            k=k,
            probed=probed,
            probes=probes,
        )
        routed_df = materialize(routed_df)
        salt_counts_df = materialize(
            routed_df.groupBy("shelf").agg(
                ceil(count("*") / self.settings.shelf_rows).alias("lanes")
            )
        )

        def group_by_salted_shard(df: DataFrame, salt_expr: str) -> GroupedData:
            return (
                df.join(salt_counts_df, "shelf")
                .selectExpr("* EXCEPT (lanes)", f"{salt_expr} AS lane")
                .groupBy("shelf", "lane")
            )

        grouped_queries = group_by_salted_shard(
            routed_df, "pmod(xxhash64(query_id), lanes)"
        )
        cogrouped = grouped_queries.cogroup(
            group_by_salted_shard(self.entries, "explode(sequence(0, lanes - 1))")
        )
        layout = self._shared_layout
        pruning_margin = self.settings.caution
        return _select_top_k(
            cogrouped.applyInArrow(
                lambda left, right: _scan_shard(left, right, layout, k, pruning_margin),
                _RESULT_SCHEMA,
            ),
            k,
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    all_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return deduplicate_by_id(typed_df, "vec_id").filter(
        f"{all_finite} AND exists(vector, x -> x != 0)"
    )


def _select_top_k(df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    other_cols = [name for name in df.columns if name not in ("query_id", "rank")]
    return (
        df.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select("query_id", "rank", *other_cols)
    )


def _long_array(values: np.ndarray) -> str:
    return "array({})".format(", ".join(f"{value}L" for value in values))


def _random_rotation(dimensions: int, block_width: int, seed: int) -> np.ndarray:
    """Return a random orthonormal map into a whole number of blocks, shaped ``[block, dimension, column]``."""
    num_blocks = math.ceil(dimensions / block_width)
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(num_blocks * block_width, dimensions))
    )
    return np.ascontiguousarray(
        basis.reshape(num_blocks, block_width, dimensions).transpose(0, 2, 1)
    )


def _rotate(ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray) -> Vectors:
    norms = np.linalg.norm(vectors, axis=1)
    return Vectors(
        ids, vectors, norms, ((vectors / norms[:, None]) @ rotation).astype(np.float32)
    )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    chunks = np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // _MAX_MATRIX_CELLS
    )
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Run Lloyd's k-means, initialized from the first rows of a shuffled sample. Empty clusters are dropped."""
    centroids = sample[:num_lists]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(sample, centroids)
        order = np.argsort(assignments, kind="stable")
        starts, sizes = find_runs(assignments[order])
        centroids = np.add.reduceat(sample[order], starts) / sizes[:, None]
    return centroids


def _slice_batches(batches: Batches, cells_per_row: int) -> Batches:
    """Slice batches to bound the size of an intermediate matrix with ``cells_per_row`` columns."""
    max_rows = max(1, _MAX_MATRIX_CELLS // cells_per_row)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _build_index_entries(batches: Batches, fitted: Broadcast) -> Batches:
    centroids, rotation = fitted.value
    for batch in filter(len, batches):
        vectors = _rotate(
            batch["vec_id"].to_numpy(), to_matrix(batch["vector"]), rotation
        )
        index_cols = {
            "list": _nearest_centroids(vectors.originals, centroids),
            "norm": vectors.norms,
        }
        block_cols = {
            f"block_{i}": to_list_array(block) for i, block in enumerate(vectors.blocks)
        }
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                **index_cols,
                **block_cols,
            }
        )


def _brute_force_search(
    batches: Batches, queries: pa.Table, layout: Broadcast, k: int
) -> Batches:
    for batch in _slice_batches(batches, max(1, len(queries))):
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = to_matrix(queries["vector"])
        batch = batch.sort_by("vec_id")
        ids, list_ids = columns(batch, "vec_id", "list")
        # Unlike a blocked matrix product, einsum rounds identical vectors identically, so their scores tie.
        scores = np.einsum("qd,nd->qn", query_vectors, to_matrix(batch["vector"]))
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
        rows = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
        hits = top_indices.ravel()
        probes = (
            np.argsort(layout.value.probe_order(query_vectors), axis=1)[
                rows, list_ids[hits]
            ]
            + 1
        )
        results = {
            "query_id": query_ids[rows],
            "vec_id": ids[hits],
            "score": scores[rows, hits],
            "probe": probes,
        }
        yield pa.record_batch(results).filter(query_ids[rows] != ids[hits])


def _route_queries(
    batches: Batches, layout: Broadcast, k: int, probed: int, probes: int
) -> Batches:
    """Yield one row per query and shard, with the lists to scan in that shard.

    The first probe includes as many lists as it takes to cover more than ``k`` vectors.
    """
    index: IndexLayout = layout.value
    for batch in _slice_batches(batches, 8 * len(index.centroids)):
        order = index.probe_order(to_matrix(batch["vector"]))
        sizes = index.list_sizes[order]
        probe_rank = np.arange(order.shape[1])
        probe_rank = np.where(sizes.cumsum(axis=1) - sizes <= k, 0, probe_rank)
        rows, positions = np.nonzero(
            (sizes > 0) & (probed <= probe_rank) & (probe_rank < probes)
        )
        list_ids = order[rows, positions]
        first_shards = index.shelf_of(list_ids, 0)
        shard_counts = (
            index.shelf_of(list_ids, index.list_sizes[list_ids] - 1) - first_shards + 1
        )
        probe_indices = owners(shard_counts)
        shards = concat_ranges(first_shards, shard_counts)
        sort_order = np.lexsort((shards, rows[probe_indices]))
        rows = rows[probe_indices][sort_order]
        list_ids = list_ids[probe_indices][sort_order]
        shards = shards[sort_order]
        starts, counts = find_runs(rows, shards)
        routed = pa.record_batch(
            {
                "row": rows[starts],
                "shelf": shards[starts],
                "lists": to_list_array(list_ids, counts),
            }
        )
        for chunk in _slice_batches(iter([routed]), index.centroids.shape[1]):
            query_batch = batch.take(chunk["row"])
            query_cols = {
                "query_id": query_batch["vec_id"],
                "query": query_batch["vector"],
                "bar": query_batch["bar"],
            }
            yield pa.record_batch(
                {**query_cols, "shelf": chunk["shelf"], "lists": chunk["lists"]}
            )


def _scan_shard(
    queries: pa.Table, shard: pa.Table, layout: Broadcast, k: int, pruning_margin: float
) -> pa.Table:
    if not len(queries) or not len(shard):
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    shard, rotation = (
        shard.sort_by([("list", "ascending"), ("vec_id", "ascending")]),
        layout.value.rotation,
    )
    ids, list_ids, norms = columns(shard, "vec_id", "list", "norm")
    blocks = np.stack([to_matrix(shard[f"block_{i}"]) for i in range(len(rotation))])
    entries = Vectors(ids, to_matrix(shard["vector"]), norms, blocks)
    query_ids, thresholds = columns(queries, "query_id", "bar")
    scan = DimensionScan(
        _rotate(query_ids, to_matrix(queries["query"]), rotation),
        thresholds,
        k,
        pruning_margin,
    )

    lists_per_query = queries["lists"].combine_chunks()
    query_indices = owners(lists_per_query.value_lengths().to_numpy())
    probed_lists = lists_per_query.flatten().to_numpy()
    for list_start, size in zip(*find_runs(list_ids)):
        active_queries = query_indices[probed_lists == list_ids[list_start]]
        for page_start in range(list_start, list_start + size, PAGE_ROWS):
            scan.visit(
                active_queries,
                entries[page_start : min(page_start + PAGE_ROWS, list_start + size)],
            )
    rows, positions = np.nonzero(scan.scores > -np.inf)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": scan.ids[rows, positions],
            "score": scan.scores[rows, positions],
        }
    )
