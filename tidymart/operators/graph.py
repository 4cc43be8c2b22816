"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014), each a grouping and a join on the edge list:

* large-star: every node links each of its larger neighbours to the smallest of itself and its
  neighbours;
* small-star: every node links itself and each of its smaller neighbours to the smallest of them.

The edge set keeps the connectivity of the graph and converges to one star per component,
centred on the component's smallest node, in O(log^2 n) rounds. No group is ever collected into
one task: a component holding a third of all nodes is just many edges to one centre. When the
session names a checkpoint folder, each round's edges are written there and read back, so the
plan does not grow round after round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.operators.materialize import materialize

MAX_ROUNDS = 100


class _Rounds:
    """Writes each round's edges under the session's checkpoint directory and reads them back
    (see ``operators.materialize``); without one the plan is kept."""

    def __init__(self, spark):
        self.spark = spark

    def cut(self, df: DataFrame) -> DataFrame:
        return materialize(df, "components")


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Adjacency (u, v) in both directions from pairs (hi, lo)."""
    return (pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
            .unionByName(pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v"))))


def _large_star(pairs: DataFrame) -> DataFrame:
    adjacency = _both_ways(pairs)
    smallest = adjacency.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (adjacency.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = (pairs.join(smallest, "hi").where(F.col("lo") != F.col("m"))
              .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return spokes.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct()


def _is_stars(pairs: DataFrame) -> bool:
    """True when every node is either a centre (only larger neighbours) or a leaf with exactly
    one neighbour, its centre. One aggregation: per node, edges where it is the larger end and
    edges where it is the smaller end."""
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")),
        F.struct(F.col("lo").alias("node"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo")))).alias("e"))
    per_node = ends.groupBy("e.node").agg(F.sum("e.as_hi").alias("hi"), F.sum("e.as_lo").alias("lo"))
    return per_node.where((F.col("hi") > 1) | ((F.col("hi") > 0) & (F.col("lo") > 0))).limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame | None = None,
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns (src, dst); ``nodes`` (column ``node``) adds nodes without edges.
    Returns (node, component). Raises if the edges have not settled after ``max_rounds``.
    """
    rounds = _Rounds(edges.sparkSession)
    a, b = F.col("src"), F.col("dst")
    pairs = rounds.cut(edges.where(a.isNotNull() & b.isNotNull() & (a != b))
                       .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    for _ in range(max_rounds):
        if _is_stars(pairs):
            break
        pairs = rounds.cut(_small_star(_large_star(pairs)))
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    labelled = (pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
                .unionByName(pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component"))))
    if nodes is not None:
        alone = nodes.select("node").where(F.col("node").isNotNull())
        labelled = labelled.unionByName(alone.select("node", F.col("node").alias("component")))
    return labelled.groupBy("node").agg(F.min("component").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of nodes sharing each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return components.join(sizes, "component").select("node", "component", "component_size")
