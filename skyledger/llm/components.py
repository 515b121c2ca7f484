"""Connected components by alternating star contraction (Kiveris et al., 2014), in a logarithmic number of steps."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import join_per_key
from skyledger.scratch import IterationCheckpoint


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    cols = pairs.columns
    return (
        pairs.select(F.greatest(*cols).alias("high"), F.least(*cols).alias("low"))
        .filter("high > low")
        .distinct()
    )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour or self (``least``), ``degree`` and smaller-neighbour count (``below``)."""
    return (
        edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        .groupBy("node")
        .agg(
            F.min("low").alias("least"),
            F.count("*").alias("degree"),
            F.expr("count_if(low < node)").alias("below"),
        )
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the component's minimum. Roots have no row."""
    edges = IterationCheckpoint("edges")
    nodes = IterationCheckpoint("nodes")
    unconverged_count = F.expr("count_if(below > 0 AND degree > 1)")
    for centre_col, neighbour_col in itertools.cycle(
        [("high", "low"), ("low", "high")]
    ):
        edges.advance(_canonicalize_edges(pairs))
        if not nodes.advance(
            _aggregate_neighbours(edges.rows), unsettled=unconverged_count
        )["unsettled"]:
            return edges.rows.toDF("node", "root")
        node_stats_df = nodes.rows.withColumnRenamed("node", centre_col)
        pairs = join_per_key(
            edges.rows, node_stats_df, centre_col, "degree", neighbour_col
        ).select(neighbour_col, "least")
        if centre_col == "high":
            pairs = pairs.union(nodes.rows.select("node", "least"))
