"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Sketch each text for its size band (see ``parity_sketches``). Two matching sets differ in at most k sketch cells.
2. Apply prefix filtering: by the pigeonhole principle, matching sets share one of their k + 1 rarest cells, so only
   those are used as join keys. This prunes texts with more than k unique cells and avoids most boilerplate cells.
3. Assign the sets that share a cell to the candidate group of its most representative set, the anchor. Near-duplicates
   share many cells but few anchors, so each set is shuffled a few times instead of once per cell or candidate pair.
4. Filter the pairs in each group by Hamming distance, then verify them on their shingles. Groups too large for one task
   are split into chunks, with the anchor replicated to each. Only sets not connected to the anchor within their own
   chunk are compared with the other chunks, so a very large group of near-duplicates takes linear work.

Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle length yields
one shingle of all its words. Null or blank texts have no shingles and never match. Shingles are compared by 64-bit
hash. Rows are distinguished by text rather than by id, since ids may be null or duplicated.
"""

import contextlib
import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.frames import (
    BloomFilter,
    carried,
    join_per_key,
    row_number,
    with_passthrough_columns,
)
from skyledger.llm.parity_sketches import (
    SET_TYPE,
    SKETCH_TYPE,
    Candidates,
    Similarity,
    pack_sets,
    sketch_texts,
)
from skyledger.llm.tasks import map_groups, map_text_batches
from skyledger.scratch import materialize, materialize_with_metrics, materialized

# Target number of shingles per chunk. Each set counts as at least _LEAST_SET_WEIGHT shingles.
CHUNK_SHINGLES = 1 << 19
_LEAST_SET_WEIGHT = 512

# A tile is one unit of comparison work: a chunk of a candidate group, plus an optional batch ("party") of probe sets
# from the group's other chunks. The "visits" column marks the probe side and "hosts" marks the build side.
_TILE = ("anchor", "chunk", "party")
_MERGES = pa.schema({"anchor": pa.int64(), "node": pa.int64(), "label": pa.int64()})
_LINKS = pa.schema(
    {"left_key": pa.binary(), "right_key": pa.binary(), "similarity": pa.float64()}
)


def _rare_cells(sketches: DataFrame) -> DataFrame:
    """Return the rarest cells of each distinct set, excluding those that occur only once.

    ``node`` is the set's lowest row number, and ``peculiar`` is the number of its cells that occur only once.
    """
    bands = sketches.select(
        "row",
        "set_key",
        "size",
        F.posexplode(F.array("own", "below")).alias("band", "sketch"),
    )
    cells = bands.selectExpr("*", "sketch.spare", "size(sketch.cells) AS listed")
    cells = cells.withColumn("cell", F.explode("sketch.cells")).drop("sketch")
    shared_cells = cells.groupBy("cell").count().filter("count > 1")
    return (
        join_per_key(cells, shared_cells, "cell", "count", "row", selective=True)
        .groupBy("set_key", "size", "band", "spare", "listed")
        .agg(
            F.min("row").alias("node"),
            F.collect_set(F.struct("count", "cell")).alias("shared"),
        )
        .filter("size(shared) > spare")
        .withColumn("peculiar", F.expr("listed - size(shared)"))
        .withColumn(
            "cell",
            F.expr("explode(slice(sort_array(shared).cell, 1, size(shared) - spare))"),
        )
        .select("node", "set_key", "size", "peculiar", "cell")
    )


def _chunk_count(condition: Column) -> Column:
    """Return an aggregate expression for the number of chunks needed by the sets matching ``condition``."""
    weight = F.when(condition, F.greatest("size", F.lit(_LEAST_SET_WEIGHT)))
    return F.least(F.ceil(F.sum(weight) / CHUNK_SHINGLES), F.count(weight))


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Group candidate sets by ``anchor`` and assign each a ``chunk`` index out of the group's ``chunks``."""
    cells = materialize(_rare_cells(sketches), "rare-cells")
    anchor_node = F.min(F.struct("peculiar", "node")).node
    anchors = cells.groupBy("cell").agg(
        F.count("*").alias("sets"), anchor_node.alias("anchor")
    )
    members = join_per_key(cells, anchors.filter("sets > 1"), "cell", "sets", "node")
    members = materialize(
        members.select("anchor", "node", "set_key", "size").distinct(), "members"
    )
    sizes = members.groupBy("anchor").agg(
        F.count("*").alias("sets"), _chunk_count(F.lit(True)).alias("chunks")
    )
    with_chunk_counts = join_per_key(members, sizes, "anchor", "sets", "node").drop(
        "sets"
    )
    return with_chunk_counts.withColumn(
        "chunk", F.pmod(F.xxhash64("anchor", "node"), "chunks")
    )


class _JoinInputs(NamedTuple):
    """Per-document metadata, candidate groups, their shingle sets, and whether any group spans multiple chunks."""

    rows: DataFrame
    crowds: DataFrame
    sets: DataFrame
    chunked: bool


@contextlib.contextmanager
def _prepare_join_inputs(
    docs: DataFrame, similarity: Similarity
) -> Iterator[_JoinInputs]:
    sketch = map_text_batches(
        functools.partial(sketch_texts, similarity=similarity), SKETCH_TYPE, "text"
    )
    sketched = docs.select(carried(docs), sketch.alias("sketch"))
    with materialized(
        sketched.select("carried", row_number(), "sketch.*"), "sketches"
    ) as sketches:
        rows = materialize(sketches.drop("own", "below"), "sets")
        groups, metrics = materialize_with_metrics(
            _build_candidate_groups(sketches),
            "crowds",
            chunked=F.expr("count_if(chunks > 1)"),
        )
    set_ids = (
        rows.groupBy("set_key")
        .agg(F.min("carried.doc_id").alias("doc_id"))
        .join(groups, "set_key", "left_semi")
    )
    packed = map_text_batches(
        functools.partial(pack_sets, similarity=similarity), SET_TYPE, "text"
    )
    sets = (
        BloomFilter(set_ids.select("doc_id"))
        .maybe_listed(docs, "doc_id")
        .select(packed.alias("set"))
        .select("set.*")
    )
    with materialized(
        sets.dropDuplicates(["set_key"]).join(set_ids, "set_key", "left_semi"),
        "shingles",
    ) as sets:
        yield _JoinInputs(rows, groups, sets, metrics["chunked"] > 0)


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _build_intra_chunk_tiles(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Build one tile per chunk, replicating the anchor to each."""
    chunks = F.when(
        F.col("node") == F.col("anchor"), _index_sequence("chunks")
    ).otherwise(F.array("chunk"))
    tiles = groups.join(sets, "set_key").withColumn("chunk", F.explode(chunks))
    return tiles.withColumns(
        {"party": F.lit(-1).cast("long"), "visits": F.lit(True), "hosts": F.lit(True)}
    )


def _build_cross_chunk_tiles(
    groups: DataFrame, sets: DataFrame, visits: Column
) -> DataFrame:
    """Split the sets matching ``visits`` into chunk-sized probe batches and build one tile per (batch, chunk)."""
    batch_counts = groups.groupBy("anchor").agg(
        F.count("*").alias("sets"), _chunk_count(visits).alias("parties")
    )
    groups = join_per_key(
        groups, batch_counts.filter("parties > 0"), "anchor", "sets", "node"
    ).join(sets, "set_key")
    build_side = groups.withColumn(
        "party", F.explode(_index_sequence("parties"))
    ).withColumn("hosts", F.lit(True))
    probe_side = groups.filter(visits).withColumn(
        "chunk", F.explode(_index_sequence("chunks"))
    )
    probe_side = probe_side.withColumns(
        {"party": F.pmod(F.xxhash64("node"), "parties"), "hosts": F.lit(False)}
    )
    return (
        build_side.unionByName(probe_side)
        .withColumn("visits", ~F.col("hosts"))
        .drop("sets", "parties")
    )


def _iter_tile_candidates(tile: list[dict]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each probe row and the indices of the build rows it has not yet been compared with."""
    build_mask = np.array([row["hosts"] for row in tile])
    for probe_idx, row in enumerate(tile):
        if row["visits"]:
            build_mask[probe_idx] = False
            yield probe_idx, np.flatnonzero(build_mask)


def _merge_labels(tile: list[dict], similarity: Similarity) -> Iterator[tuple]:
    """Merge the labels of matching sets and return the changes. Sets that already share a label are not compared."""
    candidates = Candidates([row["shingles"] for row in tile], similarity)
    anchor = tile[0]["anchor"]
    old_labels = [row["label"] for row in tile]
    labels = np.array(old_labels)
    for probe_idx, build_indices in _iter_tile_candidates(tile):
        matches, _ = candidates.links(
            probe_idx, build_indices[labels[build_indices] != labels[probe_idx]]
        )
        if len(matches):
            merged = np.append(labels[matches], labels[probe_idx])
            labels[np.isin(labels, merged)] = (
                anchor if anchor in merged else merged.min()
            )
    return (
        (anchor, old, new)
        for old, new in dict(zip(old_labels, labels.tolist())).items()
        if old != new
    )


def _iter_similar_pairs(tile: list[dict], similarity: Similarity) -> Iterator[tuple]:
    candidates = Candidates([row["shingles"] for row in tile], similarity)
    keys = [row["set_key"] for row in tile]
    for probe_idx, build_indices in _iter_tile_candidates(tile):
        for match_idx, score in zip(*candidates.links(probe_idx, build_indices)):
            if keys[probe_idx] != keys[match_idx]:
                yield *sorted((keys[probe_idx], keys[match_idx])), score


def _find_component_edges(inputs: _JoinInputs, similarity: Similarity) -> DataFrame:
    """Return a reduced edge list with the same connected components as the full similarity graph."""

    def merge_tile_labels(tiles: DataFrame) -> DataFrame:
        return map_groups(
            tiles,
            _TILE,
            functools.partial(_merge_labels, similarity=similarity),
            _MERGES,
        )

    self_labelled = inputs.crowds.withColumn("label", F.col("node"))
    edges = materialize(
        merge_tile_labels(_build_intra_chunk_tiles(self_labelled, inputs.sets)),
        "merges",
    )
    if inputs.chunked:
        groups = inputs.crowds.filter("chunks > 1").join(
            edges, ["anchor", "node"], "left"
        )
        groups = materialize(
            groups.withColumn("label", F.coalesce("label", "node")), "labelled"
        )
        edges = edges.union(
            merge_tile_labels(
                _build_cross_chunk_tiles(
                    groups, inputs.sets, F.col("label") != F.col("anchor")
                )
            )
        )
    return edges.select("node", "label")


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's metadata with its component's ``root``, ``least_id`` and ``documents`` count."""
    with _prepare_join_inputs(docs, similarity) as inputs:
        rows = inputs.rows
        roots = connected_components(_find_component_edges(inputs, similarity))
    sets = (
        rows.filter("size > 0")
        .groupBy("set_key")
        .agg(
            F.count("*").alias("copies"),
            F.min("row").alias("node"),
            F.min("carried.doc_id").alias("set_id"),
        )
    )
    sets = materialize(
        sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")),
        "roots",
    )
    components = sets.groupBy("root").agg(
        F.count("*").alias("sets"),
        F.min("set_id").alias("least_id"),
        F.sum("copies").alias("documents"),
    )
    sets = join_per_key(sets, components, "root", "sets", "node")
    non_blank_rows = join_per_key(
        rows.filter("size > 0"), sets, "set_key", "copies", "row"
    )
    blank_rows = rows.filter("size = 0").selectExpr(
        "carried", "size", "row", "carried.doc_id", "1L"
    )
    return non_blank_rows.select(
        "carried", "size", "root", "least_id", "documents"
    ).union(blank_rows)


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return every row without its text, adding ``n_shingles``, ``component_id`` and ``component_size``.

    Groups are the connected components of the similarity graph. ``component_id`` is the minimum document id in the
    component, and is null only if all of its ids are null.
    """
    return with_passthrough_columns(
        _assign_components(docs, similarity),
        n_shingles=F.col("size"),
        component_id=F.col("least_id"),
        component_size=F.col("documents"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row with the minimum id per component. All blank texts are kept."""
    identity = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "identity"
    )
    grouped = _assign_components(
        docs.select("doc_id", "text", identity), similarity
    ).filter("documents > 1")
    grouped = materialize(
        grouped.select("carried.*", "root", "least_id").distinct(), "near-copies"
    )
    canonical = (
        grouped.filter("doc_id <=> least_id")
        .groupBy("root")
        .agg(F.min("identity").alias("identity"))
    )
    duplicates = grouped.join(canonical, "identity", "left_anti")

    bloom = BloomFilter(grouped.select("doc_id"))
    has_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    candidates = bloom.maybe_listed(docs.filter(has_words), "doc_id").select(
        identity, F.struct("*").alias("whole")
    )
    deduplicated = (
        candidates.dropDuplicates(["identity"])
        .join(duplicates, "identity", "left_anti")
        .select("whole.*")
    )
    return (
        bloom.unlisted(docs.filter(has_words), "doc_id")
        .union(docs.filter(~has_words))
        .union(deduplicated)
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from rows to sets.

    The pairs have columns ``left_key``, ``right_key`` and ``similarity``. The mapping has every row without its text,
    plus ``set_key`` and ``n_shingles``; rows with the same key match each other unless they are blank. The pair count
    is quadratic in the number of distinct near-duplicates in a group, so prefer ``near_duplicate_groups`` if only the
    groups are needed.
    """
    with _prepare_join_inputs(docs, similarity) as inputs:
        tiles = _build_intra_chunk_tiles(
            inputs.crowds.filter("chunks = 1"), inputs.sets
        )
        if inputs.chunked:
            tiles = tiles.unionByName(
                _build_cross_chunk_tiles(
                    inputs.crowds.filter("chunks > 1"), inputs.sets, F.lit(True)
                )
            )
        pairs = map_groups(
            tiles,
            _TILE,
            functools.partial(_iter_similar_pairs, similarity=similarity),
            _LINKS,
        )
        membership = with_passthrough_columns(
            inputs.rows, set_key=F.col("set_key"), n_shingles=F.col("size")
        )
        return materialize(pairs.distinct(), "links"), membership
