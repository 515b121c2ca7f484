"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The trees are fitted on a bounded sample, and every vector is then assigned to one leaf per tree. A query traverses all
trees with a single priority queue, which yields leaves in order of increasing distance. Spark cogroups queries and
vectors by leaf and block, and the candidates are ranked by exact inner product.

The number of leaves to probe depends on the data, so it is estimated empirically: exact neighbours are computed by
brute force for a sample of the queries, and the probe count is chosen to reach the target recall on that sample.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import bounded_sample
from skyledger.llm.tasks import broadcast_value
from skyledger.llm.texts import list_array
from skyledger.scratch import materialize, materialize_with_metrics

# Approximate upper bounds on the number of vectors and queries that a task compares at once.
BLOCK_VECTORS = 2048
BLOCK_QUERIES = 1024

_SAMPLES_PER_LEAF = 8
_MATCHES = "query_id long, vec_id long, score double"


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


class Forest:
    """Complete binary trees in heap order: the root is node 1, and node n has children 2n and 2n + 1.

    Vectors are scaled into the unit ball and augmented with one extra dimension to give them unit norm. This reduces
    maximum inner product search to nearest neighbour search (Bachrach et al., 2014).
    """

    def __init__(self, sample: np.ndarray, radius: float, trees: int, depth: int):
        self.trees = trees
        self.leaves_per_tree = 1 << depth
        self._radius = radius
        self._normals = np.zeros((trees, 1 << depth, sample.shape[1] + 1))
        self._offsets = np.zeros((trees, 1 << depth))
        points = self._lifted(sample)
        rng = np.random.default_rng(0)
        for tree in range(trees):
            self._split(tree, 1, points, rng)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._radius
        return np.column_stack((scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))))

    def _split(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Recursively split ``points`` at their median projection.

        The direction is the difference of two random points, refined by one power iteration towards the principal axis.
        """
        if node >= self.leaves_per_tree or len(points) < 2:
            return
        centred = points - points.mean(axis=0)
        normal = centred @ np.subtract(*rng.choice(points, 2, replace=False)) @ centred
        normal = normal if normal.any() else rng.normal(size=len(normal))
        self._normals[tree, node] = normal = normal / np.linalg.norm(normal)
        self._offsets[tree, node] = offset = np.median(projections := points @ normal)
        self._split(tree, 2 * node, points[projections <= offset], rng)
        self._split(tree, 2 * node + 1, points[projections > offset], rng)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree. Leaf ids are unique across the forest."""
        points, leaves = self._lifted(vectors), []
        for tree in range(self.trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                projections = np.einsum("ij,ij->i", self._normals[tree, nodes], points)
                nodes = 2 * nodes + (projections > self._offsets[tree, nodes])
            leaves.append(nodes + (tree - 1) * self.leaves_per_tree)
        return np.column_stack(leaves)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by the sum of squared distances from ``query`` to the separating hyperplanes."""
        query = query / np.abs(query).max()
        margins = (
            self._normals[:, :, :-1] @ (query / np.linalg.norm(query)) - self._offsets
        ).tolist()
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            while node < self.leaves_per_tree:
                margin = margins[tree][node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * self.leaves_per_tree


class ForestIndex(NamedTuple):
    """A fitted ``forest``, all valid vectors with their assigned ``leaves``, and the vector count per leaf."""

    forest: Forest
    vectors: DataFrame
    leaf_sizes: np.ndarray
    dimensions: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("embedding") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame, *, trees: int = 12, sample_rows: int = 16_384
) -> ForestIndex:
    """Index each ``embedding`` by ``vec_id``, using ``trees`` trees fitted on ``sample_rows`` sampled vectors.

    A row is dropped if its id is null, or if its vector is null, is all zeros, contains a null or non-finite value, or
    does not have the most common length. Duplicate ids keep the smallest vector in sort order. The input may be empty.
    """
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    dimensions = most_common.length if most_common else 1
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    vectors, metrics = materialize_with_metrics(
        _deduplicate_vectors(vectors, dimensions).withColumn("norm", norm),
        "vectors",
        rows=F.count("*"),
        radius=F.max("norm"),
    )
    sample = bounded_sample(vectors, "vec_id", sample_rows, metrics["rows"]).toArrow()
    target_leaves = min(math.sqrt(metrics["rows"]) / 2, len(sample) / _SAMPLES_PER_LEAF)
    points = (
        _to_matrix(sample["embedding"]) if len(sample) else np.zeros((0, dimensions))
    )
    forest = Forest(
        points, metrics["radius"] or 1.0, trees, round(math.log2(max(1, target_leaves)))
    )
    forest_bc = broadcast_value(vectors.sparkSession, forest)

    @F.arrow_udf("array<long>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return list_array(
            forest_bc.value.leaves_of(_to_matrix(embeddings)).ravel(),
            trees * np.arange(len(embeddings) + 1),
        )

    indexed = materialize(
        vectors.select(
            "vec_id", "embedding", assign_leaves("embedding").alias("leaves")
        ),
        "forest",
    )
    leaf_sizes = np.zeros(trees * forest.leaves_per_tree, np.int64)
    leaf_counts = (
        indexed.select(F.explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .toArrow()
    )
    leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    return ForestIndex(forest, indexed, leaf_sizes, dimensions)


def _find_top_k_matches(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches in ``vectors``, excluding the query's own id."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    if not len(query_ids) or not len(vec_ids):
        return pa.table(
            {"query_id": query_ids[:0], "vec_id": vec_ids[:0], "score": np.zeros(0)}
        )
    query_matrix = _to_matrix(queries["embedding"])
    vec_matrix = _to_matrix(vectors["embedding"])
    not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(not_self, query_matrix @ vec_matrix.T, -np.inf)
    cutoff = np.partition(approx_scores, -min(k, len(vec_matrix)), axis=1)[
        :, -min(k, len(vec_matrix))
    ]
    # Matrix product rounding varies between blocks, so use it only to shortlist candidates, within an error tolerance.
    # Recompute their scores in a fixed summation order so that identical vectors tie regardless of block.
    tolerance = (
        1e-15
        * query_matrix.shape[1]
        * np.abs(query_matrix)
        @ np.abs(vec_matrix).max(axis=0)
    )
    query_idx, vec_idx = np.nonzero(
        not_self & (approx_scores >= (cutoff - tolerance)[:, None])
    )
    scores = sum(
        left[query_idx] * right[vec_idx]
        for left, right in zip(query_matrix.T.copy(), vec_matrix.T.copy())
    )
    order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[vec_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct matches. Spark applies the limit per task before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def estimate_leaves_for_recall(
    index: ForestIndex, queries: pa.Table, k: int, recall: float
) -> int:
    """Return the minimum number of leaves to probe per query to reach ``recall`` on a small sample of ``queries``."""
    queries_bc = broadcast_value(index.vectors.sparkSession, queries)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_matches(
                queries_bc.value, pa.table(batch), k
            ).to_batches()

    ground_truth = _rank_matches(
        index.vectors.mapInArrow(search_brute_force, _MATCHES), k
    )
    ground_truth = (
        index.vectors.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id")
        .agg(F.collect_list("leaves"))
    )
    queries_by_id = dict(
        zip(queries["vec_id"].to_pylist(), _to_matrix(queries["embedding"]))
    )
    probes_needed = []
    for query_id, neighbour_leaves in ground_truth.collect():
        probe_ranks = np.argsort(list(index.forest.walk(queries_by_id[query_id]))) + 1
        probes_needed.extend(probe_ranks[np.array(neighbour_leaves)].min(axis=1))
    return int(np.quantile(probes_needed or [1], recall, method="higher"))


def _salt_and_replicate(
    rows: DataFrame, block_counts: DataFrame, own: str, other: str
) -> DataFrame:
    """Salt ``rows`` across their leaf's ``own`` blocks and replicate them to each of its ``other`` blocks."""
    return rows.join(block_counts, "leaf").select(
        "vec_id",
        "embedding",
        "leaf",
        F.pmod(F.xxhash64("vec_id"), f"{own}s").alias(own),
        F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other),
    )


def _explode_leaves(rows: DataFrame) -> DataFrame:
    return rows.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))


def _leaves_to_probe(index: ForestIndex, k: int, leaves: int) -> Column:
    """Return a column of the leaf ids to probe for each query.

    Takes the nearest ``leaves`` leaves, then adds more until those from a single tree contain more than ``k`` vectors,
    since one of them may be the query itself.
    """
    index_bc = broadcast_value(
        index.vectors.sparkSession, (index.forest, index.leaf_sizes.tolist())
    )

    def select_leaves(query: np.ndarray) -> list[int]:
        forest, leaf_sizes = index_bc.value
        visited = []
        candidates_per_tree = [0] * forest.trees
        for leaf in forest.walk(query):
            visited.append(leaf)
            candidates_per_tree[leaf // forest.leaves_per_tree] += leaf_sizes[leaf]
            if len(visited) >= leaves and max(candidates_per_tree) > k:
                break
        return visited

    @F.arrow_udf("array<long>")
    def select_leaves_udf(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            map(select_leaves, _to_matrix(embeddings)), pa.list_(pa.int64())
        )

    return select_leaves_udf("embedding")


def nearest_neighbours(
    index: ForestIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    trial_queries: int = 256,
    leaves: int | None = None,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` approximate nearest neighbours per query.

    The score is the double-precision inner product. Ties go to the smaller id, and a query never matches its own id.
    ``queries`` has the same columns as the indexed table and is filtered and deduplicated the same way. Each query
    probes ``leaves`` leaves, by default the number needed to reach ``recall`` on a sample of ``trial_queries`` queries.
    """
    spark = queries.sparkSession
    queries, metrics = materialize_with_metrics(
        _deduplicate_vectors(queries, index.dimensions), "queries", rows=F.count("*")
    )
    if not metrics["rows"]:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    if leaves is None:
        query_sample = bounded_sample(
            queries, "vec_id", trial_queries, metrics["rows"]
        ).toArrow()
        leaves = estimate_leaves_for_recall(index, query_sample, k, recall)
    probes = _explode_leaves(
        materialize(
            queries.withColumn("leaves", _leaves_to_probe(index, k, leaves)), "visits"
        )
    )

    # Safe to broadcast: at most one row per leaf, and the number of leaves is bounded by the index's sample size.
    leaf_sizes = spark.createDataFrame(
        pa.table({"leaf": np.arange(len(index.leaf_sizes)), "size": index.leaf_sizes})
    )
    block_counts = (
        probes.groupBy("leaf")
        .count()
        .join(F.broadcast(leaf_sizes.filter("size > 0")), "leaf")
        .select(
            "leaf",
            F.ceil(F.col("count") / BLOCK_QUERIES).alias("query_blocks"),
            F.ceil(F.col("size") / BLOCK_VECTORS).alias("vector_blocks"),
        )
    )
    block_counts = F.broadcast(materialize(block_counts, "blocks"))
    group_keys = ("leaf", "query_block", "vector_block")
    query_groups = _salt_and_replicate(
        probes, block_counts, "query_block", "vector_block"
    ).groupBy(*group_keys)
    vector_groups = _salt_and_replicate(
        _explode_leaves(index.vectors), block_counts, "vector_block", "query_block"
    ).groupBy(*group_keys)
    return _rank_matches(
        query_groups.cogroup(vector_groups).applyInArrow(
            lambda left, right: _find_top_k_matches(left, right, k), _MATCHES
        ),
        k,
    )
