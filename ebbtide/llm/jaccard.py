"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct shingles,
or its entire word sequence if that is shorter than one shingle. Shingles are compared by 64-bit hash.

1. Sets are bucketed by signature so that similar sets share a bucket. Most sets share no bucket with another set.
2. Identical sets are deduplicated, and large buckets are split into cells of bounded size.
3. An R-tree over each cell's count vectors finds candidate pairs whose overlap may reach the threshold.
4. Candidates are verified on their shingles. For connected components this happens within each cell, so the pairs
   are never materialized.

A text that is null or has no words has an empty set and matches nothing. Rows are deduplicated by ``doc_id``, and
rows with a null id are dropped. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    struct,
    xxhash64,
)

from ebbtide.llm.arrays import (
    Batches,
    columns,
    to_list_array,
    to_matrix,
    mix64,
    rebatch_by_key,
)
from ebbtide.llm.count_tree import CountTree
from ebbtide.llm.frames import (
    map_batches,
    deduplicate_by_id,
    materialize,
    stores_only_result,
    exclude_ids,
)
from ebbtide.llm.linking import merge_components, find_connected_components
from ebbtide.llm.shingles import ShingleSets
from ebbtide.llm.texts import Texts, iter_text_chunks
from ebbtide.operators.joins import salted_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Maximum number of frequent shingles ordered last in signatures, and the index width of the table that flags them.
_MAX_FREQUENT_SHINGLES = 1 << 16
_MARK_BITS = 22
_INITIAL_CANDIDATES = 3
# When sizing tiles that include text, each text counts as one extra row per this many bytes.
_ROW_BYTES = 1 << 15


class JaccardJoin:
    """A similarity self-join in which two documents match if their Jaccard similarity is at least ``threshold``.

    ``groups`` is the dimension of the count vectors, and a cell holds at most about ``2 * tile_rows`` vectors.
    Neither parameter affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        groups: int = 128,
        tile_rows: int = 512,
    ):
        if not 0.01 <= threshold <= 1 or min(shingle_words, groups, tile_rows) < 1:
            raise ValueError("the threshold must be 0.01 to 1, and the sizes positive")
        self._words = shingle_words
        self._tile_rows = tile_rows
        self._threshold = Fraction(threshold).limit_denominator(10_000)

        texts_df = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
        signatures_df = materialize(self._sign(texts_df))
        shared_df = materialize(_find_shared_signatures(signatures_df))
        schema = "doc_id long, text string, digest binary, counts array<int>"
        candidates_df = texts_df.join(shared_df.select("doc_id").distinct(), "doc_id")
        self._points = materialize(
            map_batches(
                candidates_df,
                _compute_count_vectors,
                schema,
                words=shingle_words,
                groups=groups,
            )
        )
        self._sizes = signatures_df.select("doc_id", "n_shingles")

        canonical_df = materialize(
            self._points.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
        )
        self._set_ids = self._points.join(canonical_df, "digest").select(
            "doc_id", "set_id"
        )
        members_df = shared_df.join(
            canonical_df.selectExpr("set_id AS doc_id"), "doc_id"
        ).distinct()
        self._buckets = _deduplicate_buckets(materialize(members_df))

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``set_id``, the smallest id with the same non-empty set."""
        return self._sizes.join(self._set_ids, "doc_id", "left").withColumn(
            "set_id", coalesce("set_id", "doc_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ids ``a < b`` from :meth:`members` with their ``similarity``."""
        return self._verify(
            self._all_candidates(self._buckets.withColumn("label", col("doc_id")))
        )

    def link_counts(self) -> DataFrame:
        """Return :meth:`members` with ``n_links``, the number of other documents that each document matches.

        Exact duplicates are counted as weights on their set and never paired. Near-duplicates use :meth:`pairs`.
        """
        members_df = materialize(self.members())
        set_counts_df = members_df.groupBy("set_id").agg(count("*").alias("copies"))
        symmetric_df = self.pairs().selectExpr(
            "stack(2, a, b, b, a) AS (set_id, partner)"
        )
        neighbors_df = symmetric_df.join(
            set_counts_df.toDF("partner", "copies"), "partner"
        ).select("set_id", "copies")
        match_counts_df = neighbors_df.union(
            set_counts_df.selectExpr("set_id", "copies - 1")
        )
        totals_df = match_counts_df.groupBy("set_id").agg(
            F.sum("copies").alias("n_links")
        )
        return salted_join(members_df, totals_df, "set_id").select(
            *members_df.columns, "n_links"
        )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        A large near-duplicate cluster has far more edges than are needed to connect it. A first pass therefore checks
        a few candidates per set, and the exhaustive search then skips pairs that are already connected.
        """
        initial_df = materialize(
            find_connected_components(self._verify(self._first_candidates()))
        )
        labelled_df = materialize(
            _map_to_components(
                self._buckets.withColumn("label", col("doc_id")), "label", initial_df
            )
        )
        edges_df = self._spanning_links(labelled_df)
        merged_df = find_connected_components(
            _map_to_components(
                _map_to_components(edges_df, "a", initial_df), "b", initial_df
            )
        )

        assigned_df = materialize(
            _map_to_components(
                _map_to_components(self._set_ids, "set_id", initial_df),
                "set_id",
                merged_df,
            )
        )
        component_ids_df = materialize(
            assigned_df.groupBy("set_id").agg(F.min("doc_id").alias("component_id"))
        )
        return self._sizes.join(
            assigned_df.join(component_ids_df, "set_id"), "doc_id", "left"
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )

    def _sign(self, texts_df: DataFrame) -> DataFrame:
        frequent = (
            map_batches(
                texts_df.select("text"),
                _count_shingles,
                "shingle long, sets long",
                words=self._words,
            )
            .groupBy("shingle")
            .agg(F.sum("sets").alias("sets"))
            .orderBy(desc("sets"), "shingle")
            .limit(_MAX_FREQUENT_SHINGLES)
        )
        frequent = texts_df.sparkSession.sparkContext.broadcast(
            np.array([row[0] for row in frequent.collect()], np.int64)
        )
        schema = "doc_id long, n_shingles long, leading array<long>, met array<long>"
        return map_batches(
            texts_df,
            _compute_signatures,
            schema,
            words=self._words,
            threshold=self._threshold,
            frequent=frequent,
        )

    def _first_candidates(self) -> DataFrame:
        """Sample a few candidate pairs per set, each from a random tile of one of its buckets."""
        tile_expr = (
            f"pmod(xxhash64(doc_id, signature), ceil(members / {self._tile_rows}))"
        )
        cells_df = self._buckets.selectExpr(
            "doc_id",
            f"xxhash64(signature, {tile_expr}) AS cell",
            "doc_id label",
            "0 side",
        )
        rank = row_number().over(Window.partitionBy("a").orderBy(xxhash64("a", "b")))
        candidates_df = self._search(cells_df, _find_initial_candidates).distinct()
        return (
            candidates_df.withColumn("choice", rank)
            .filter(col("choice") <= _INITIAL_CANDIDATES)
            .select("a", "b")
        )

    def _all_candidates(self, labelled_df: DataFrame) -> DataFrame:
        """Return all candidate pairs with different labels."""
        return self._search(self._cells(labelled_df), _find_all_candidates).distinct()

    def _spanning_links(self, labelled_df: DataFrame) -> DataFrame:
        """Return a subset of edges that preserves connectivity between labels. No cell emits more edges than rows.

        Sets just below the threshold share dozens of buckets, so candidate pairs are first grouped into unverified
        components (``circle``). Each component then replaces its buckets, unless tiling it would replicate more text.
        """
        edges_df = materialize(
            self._search(
                self._cells(labelled_df), _link_candidate_components
            ).distinct()
        )
        if edges_df.isEmpty():
            return edges_df
        weights_df = self._points.selectExpr(
            "doc_id", f"1 + octet_length(text) DIV {_ROW_BYTES} AS weight"
        )
        clustered_df = materialize(
            labelled_df.join(
                find_connected_components(edges_df).toDF("doc_id", "circle"), "doc_id"
            ).join(weights_df, "doc_id")
        )
        is_dense = expr(
            f"pow(count(DISTINCT doc_id), 2) <= {self._tile_rows} * count(*) AS is_dense"
        )
        rebucketed_df = clustered_df.join(
            materialize(clustered_df.groupBy("circle").agg(is_dense)), "circle"
        ).selectExpr(
            "doc_id",
            "label",
            "weight",
            "xxhash64(circle, IF(is_dense, 0, signature)) AS signature",
        )
        cells_df = self._cells(materialize(rebucketed_df.distinct()), "weight")
        return self._search(cells_df, _find_connecting_edges, "text", words=self._words)

    def _cells(self, labelled_df: DataFrame, weight_expr: str = "1") -> DataFrame:
        """Assign sets to cells so that every pair in a bucket with different labels shares a cell.

        A cell is a pair of tiles from one bucket. The bucket's most common label gets dedicated tiles, which do not
        need to be compared with each other.
        """
        tile_rows = self._tile_rows
        tiling_df = (
            labelled_df.groupBy("signature", "label")
            .agg(expr(f"sum({weight_expr}) AS count"))
            .groupBy("signature")
            .agg(
                F.max(struct("count", "label")).alias("main"),
                F.sum("count").alias("total"),
            )
            .filter("total > main.count")
            .selectExpr(
                "signature",
                f"IF(total > {tile_rows}, main.label, NULL) AS main_label",
                f"ceil((total - main.count) / {tile_rows}) AS mixed_tiles",
                f"IF(total > {tile_rows}, ceil(main.count / {tile_rows}), 0) AS main_tiles",
            )
        )
        is_main = "label <=> main_label"
        hash_expr = "xxhash64(doc_id, signature)"
        return (
            labelled_df.join(materialize(tiling_df), "signature")
            .selectExpr(
                "*",
                f"IF({is_main}, mixed_tiles + pmod({hash_expr}, main_tiles), pmod({hash_expr}, mixed_tiles)) AS tile",
                f"explode(sequence(0, mixed_tiles + IF({is_main}, 0, main_tiles) - 1)) AS other",
            )
            .selectExpr(
                "doc_id",
                "xxhash64(signature, least(tile, other), greatest(tile, other)) AS cell",
                "label",
                "int(sign(tile - other)) AS side",
            )
        )

    def _search(
        self, cells_df: DataFrame, step, *extra_cols: str, **settings
    ) -> DataFrame:
        points_df = cells_df.join(
            self._points.select("doc_id", "counts", *extra_cols), "doc_id"
        )
        partitioned_df = points_df.repartition("cell").sortWithinPartitions("cell")
        return map_batches(
            partitioned_df,
            step,
            "a long, b long",
            threshold=self._threshold,
            **settings,
        )

    def _verify(self, pairs_df: DataFrame) -> DataFrame:
        texts_df = self._points.select("doc_id", "text")
        text_pairs_df = pairs_df.join(texts_df.toDF("b", "other"), "b").join(
            texts_df.toDF("a", "text"), "a"
        )
        schema = "a long, b long, similarity double"
        return map_batches(
            text_pairs_df,
            _filter_similar_pairs,
            schema,
            words=self._words,
            threshold=self._threshold,
        )


@stores_only_result
def near_copy_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute :meth:`JaccardJoin.components` for the documents and delete the join's intermediate tables."""
    return JaccardJoin(docs, shingle_words, threshold).components()


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the document with the smallest ``doc_id`` in each near-duplicate cluster."""
    docs = deduplicate_by_id(docs)
    duplicates_df = near_copy_groups(docs, shingle_words, threshold).filter(
        "doc_id != component_id"
    )
    return exclude_ids(docs, duplicates_df)


def _find_shared_signatures(signatures_df: DataFrame) -> DataFrame:
    """Return the ``(doc_id, signature)`` rows whose signature occurs more than once. Some rows appear twice."""
    leading_df = signatures_df.select("doc_id", explode("leading").alias("signature"))
    shared_df = leading_df.withColumn(
        "sets", count("*").over(Window.partitionBy("signature"))
    ).filter("sets > 1")
    return shared_df.drop("sets").union(signatures_df.select("doc_id", explode("met")))


def _deduplicate_buckets(members_df: DataFrame) -> DataFrame:
    """Drop singleton buckets and keep one bucket per distinct membership, since near-duplicates share many."""
    fingerprint_aggs = [
        count("*").alias("members"),
        F.min("doc_id").alias("first"),
        expr("bit_xor(xxhash64(doc_id)) ids"),
    ]
    distinct_buckets_df = (
        members_df.groupBy("signature")
        .agg(*fingerprint_aggs)
        .filter("members > 1")
        .groupBy("members", "first", "ids")
        .agg(F.min("signature").alias("signature"))
    )
    return materialize(
        members_df.join(
            materialize(distinct_buckets_df.select("signature", "members")), "signature"
        )
    )


def _map_to_components(
    df: DataFrame, id_col: str, components_df: DataFrame
) -> DataFrame:
    """Replace each id in ``id_col`` with its component label, if it has one."""
    joined_df = df.join(components_df.toDF(id_col, "_component"), id_col, "left")
    return joined_df.withColumn(id_col, coalesce("_component", id_col)).drop(
        "_component"
    )


def _count_shingles(batches: Batches, words: int) -> Batches:
    for _, texts in iter_text_chunks(batches):
        shingles, doc_counts = np.unique(
            ShingleSets.of(texts, words).hashes, return_counts=True
        )
        yield pa.record_batch(
            {
                "shingle": shingles[doc_counts > 2].view(np.int64),
                "sets": doc_counts[doc_counts > 2],
            }
        )


def _compute_signatures(
    batches: Batches, words: int, threshold: Fraction, frequent: Broadcast
) -> Batches:
    """Yield each set's signatures that are first occurrences in its chunk (``leading``) or repeat in it (``met``).

    Only first occurrences are shuffled to find shared signatures, so a hot signature cannot skew a task.
    """
    unused_bits = np.uint64(64 - _MARK_BITS)
    is_rare = np.ones(1 << _MARK_BITS, bool)
    is_rare[frequent.value.view(np.uint64) >> unused_bits] = False
    for batch, texts in iter_text_chunks(batches):
        sets = ShingleSets.of(texts, words)
        row_indices, signatures = sets.signatures(
            threshold, is_rare[sets.hashes >> unused_bits]
        )
        # Dictionary codes are assigned in order of first occurrence.
        codes = pa.array(signatures).dictionary_encode().indices.to_numpy()
        is_first, is_repeated = (
            np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
            np.bincount(codes)[codes] > 1,
        )
        signature_lists = {
            name: to_list_array(
                signatures[mask], np.bincount(row_indices[mask], minlength=len(texts))
            )
            for name, mask in (("leading", is_first), ("met", is_repeated))
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sets.sizes, **signature_lists}
        )


def _compute_count_vectors(batches: Batches, words: int, groups: int) -> Batches:
    for batch, texts in iter_text_chunks(batches):
        sets = ShingleSets.of(texts, words)
        with_digest = batch.append_column("digest", pa.array(sets.digests()))
        yield with_digest.append_column(
            "counts", to_list_array(sets.count_vectors(groups))
        )


def _find_initial_candidates(batches: Batches, threshold: Fraction) -> Batches:
    """Pair each point with its lowest-hash candidate, if that hash is lower than the point's own."""
    for batch in rebatch_by_key(batches, "cell"):
        batch = batch.take(np.argsort(mix64(batch["doc_id"].to_numpy())))
        ids, cells, labels = columns(batch, "doc_id", "cell", "label")
        neighbors = np.arange(len(ids))
        for left, right in CountTree(to_matrix(batch["counts"]), cells, labels).pairs(
            threshold
        ):
            np.minimum.at(neighbors, np.maximum(left, right), np.minimum(left, right))
        yield pa.record_batch({"a": ids, "b": ids[neighbors]}).filter(
            ids != ids[neighbors]
        )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield the pairs within complete cells that pass the R-tree bound, as ``(2, n)`` arrays of row indices."""
    cells, labels, sides = columns(batch, "cell", "label", "side")
    for left, right in CountTree(to_matrix(batch["counts"]), cells, labels).pairs(
        threshold
    ):
        # Points from the same tile are only paired in that tile's diagonal cell, where the side is 0.
        yield np.stack((left, right))[:, sides[left] * sides[right] <= 0]


def _find_all_candidates(batches: Batches, threshold: Fraction) -> Batches:
    for batch in rebatch_by_key(batches, "cell"):
        ids = batch["doc_id"].to_numpy()
        for pairs in _iter_candidate_pairs(batch, threshold):
            yield pa.record_batch(
                {"a": ids[pairs].min(axis=0), "b": ids[pairs].max(axis=0)}
            )


def _link_candidate_components(batches: Batches, threshold: Fraction) -> Batches:
    """Yield an edge from each point to the smallest id reachable through candidate pairs, excluding self-loops."""
    for batch in rebatch_by_key(batches, "cell"):
        ids, nodes = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
        roots = np.arange(len(ids))
        for pairs in _iter_candidate_pairs(batch, threshold):
            roots = merge_components(roots, nodes[pairs])
        yield pa.record_batch({"a": ids, "b": ids[roots]}).filter(ids != ids[roots])


def _find_connecting_edges(
    batches: Batches, words: int, threshold: Fraction
) -> Batches:
    """Verify candidate pairs whose labels are not yet connected, and yield the edges that connect them."""
    numerator, denominator = threshold.as_integer_ratio()
    for batch in rebatch_by_key(batches, "cell"):
        sets = [
            shingles
            for _, texts in iter_text_chunks([batch])
            for shingles in ShingleSets.of(texts, words).each()
        ]
        ids, labels = columns(batch, "doc_id", "label")
        _, first_indices, nodes = np.unique(
            labels, return_index=True, return_inverse=True
        )
        components, endpoints = first_indices[nodes], []
        for pairs in _iter_candidate_pairs(batch, threshold):
            for left, right in pairs[
                :, components[pairs[0]] != components[pairs[1]]
            ].T.tolist():
                if components[left] == components[right]:
                    continue
                overlap = len(
                    np.intersect1d(sets[left], sets[right], assume_unique=True)
                )
                if (
                    overlap * denominator
                    >= (len(sets[left]) + len(sets[right]) - overlap) * numerator
                ):
                    components[components == components[right]] = components[left]
                    endpoints += [left, right]
        yield pa.record_batch({"a": ids[endpoints[::2]], "b": ids[endpoints[1::2]]})


def _filter_similar_pairs(batches: Batches, words: int, threshold: Fraction) -> Batches:
    for batch, texts in iter_text_chunks(batches):
        left, right = ShingleSets.of(texts, words), ShingleSets.of(
            Texts.of(batch["other"]), words
        )
        overlap = np.array(
            [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(left.each(), right.each())
            ]
        )
        union = left.sizes + right.sizes - overlap
        scored_pairs = batch.select(["a", "b"]).append_column(
            "similarity", pa.array(overlap / union)
        )
        yield scored_pairs.filter(
            overlap * threshold.denominator >= union * threshold.numerator
        )
