"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.joins import join_skewed_groups
from meterlab.llm.workspace import Workspace


def connected_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each non-root ``node`` to its component's smallest node as ``root``.

    Converges in a logarithmic number of iterations, and needs none if the edges already form a star forest.
    """
    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = workspace.store(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        neighbour_stats = workspace.store(_aggregate_neighbours(edges))
        large_star = join_skewed_groups(
            edges, neighbour_stats.withColumnRenamed("node", "root"), "root", "degree"
        )
        large_star = workspace.store(
            large_star.select("node", F.col("lowest").alias("root")).distinct()
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_roots = workspace.store(
            large_star.groupBy("node").agg(
                F.min("root").alias("lowest"), F.count("*").alias("degree")
            )
        )
        relinked = (
            join_skewed_groups(large_star, min_roots, "node", "degree")
            .filter("root != lowest")
            .select("root", "lowest")
        )
        small_star = workspace.store(
            min_roots.select("node", F.col("lowest").alias("root"))
            .union(relinked)
            .distinct()
        )
        workspace.discard(edges, neighbour_stats, large_star, min_roots)
        edges = small_star
    return edges


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's ``lowest`` neighbour (itself included), ``degree`` and count of ``smaller`` neighbours."""
    return (
        edges.union(edges.select("root", "node"))
        .groupBy("node")
        .agg(
            F.min(F.least("node", "root")).alias("lowest"),
            F.count("*").alias("degree"),
            F.count_if(F.col("root") < F.col("node")).alias("smaller"),
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        _aggregate_neighbours(edges).filter("smaller > 0 AND degree > 1").count() == 0
    )
