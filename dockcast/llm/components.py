"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation and a join, so no task collects a node's adjacency list. The
number of iterations is logarithmic in the longest path length, or log-squared in the worst case.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from dockcast.llm.frames import checkpoint, aggregate_for_skew_join
from dockcast.sources.scratch import delete_materialized


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = aggregate_for_skew_join(
        edges, "node", least=F.min("other")
    ).withColumnRenamed("node", "other")
    return edges.join(min_neighbours, "other", "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_for_skew_join(edges, "node", least=F.min("other"))
    new_edges = (
        edges.join(min_neighbours, "node")
        .select(explode(array("node", "other")), "least")
        .toDF("node", "other")
    )
    return new_edges.where("node != other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a leaf pointing to one root or a root with only incoming edges."""
    endpoints = edges.select(posexplode(array("node", "other")))
    node_stats = endpoints.groupBy("col").agg(
        count("*").alias("degree"), bool_or(col("pos") == 0).alias("points")
    )
    return node_stats.where("points AND degree > 1").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column integer edge list to its `root`, the smallest node in its component."""
    oriented_edges = input_edges.select(
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("other"),
    )
    edges = checkpoint(oriented_edges.where("node != other"))
    while True:
        previous_edges = edges
        edges = checkpoint(_small_star(_large_star(edges)))
        delete_materialized(previous_edges)
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
