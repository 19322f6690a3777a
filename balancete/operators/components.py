"""Connected components, using the large-star and small-star steps of Kiveris et al. (SoCC 2014).

The number of edges never grows, and a chain of n nodes takes about log n iterations. Each step is an
aggregation and a join, so high-degree nodes are handled by partial aggregation and skew join splitting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.columns import explode_records
from balancete.operators.joins import look_up
from balancete.storage import IterationCheckpoints


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, root = F.col("node"), F.col("root")
    return edges.select(
        explode_records(["node", "other"], [(node, root), (root, node)])
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    hops = look_up(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left"
    )
    return hops.select("node", F.coalesce("lowest", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        look_up(edges, min_neighbours, ["node"])
        .select(src.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: no node that has a root has any other edge."""
    has_root = F.bool_or(F.col("other") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_root & (F.count("*") > 1)).alias("is_unsettled"))
    )
    return nodes.filter("is_unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Roots themselves are not listed.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    checkpoints = IterationCheckpoints()
    current_edges = checkpoints.store(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(current_edges):
        current_edges = checkpoints.store(_small_star(_large_star(current_edges)))
    return current_edges
