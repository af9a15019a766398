"""Graph algorithms over books and currencies, using iterative joins on materialized results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.operators.lookup import salted_join, with_group_aggregates
from spreadlake.session import pin


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge between `source` and `target` in both directions."""
    source, target = F.col("source"), F.col("target")
    directions = F.array(
        F.struct(source, target),
        F.struct(target.alias("source"), source.alias("target")),
    )
    other_columns = [
        name for name in edges_df.columns if name not in ("source", "target")
    ]
    return edges_df.select(F.inline(directions), *other_columns)


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, "source", "target", least=F.least("source", F.min("target"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its `component`, the smallest node connected to it.

    Alternates large-star and small-star steps (Kiveris et al., 2014). Every edge points from a
    larger node to a smaller one, and the graph converges to one star per component. In practice
    the number of iterations is logarithmic, even for long chains.
    """
    source = F.col("source")
    target = F.col("target")
    min_neighbour = F.col("least")
    edges_df = edges_df.select(
        F.greatest(source, target).alias("source"),
        F.least(source, target).alias("target"),
    )
    edges_df = edges_df.filter(source != target)
    while True:
        large_star_df = (
            _with_min_neighbour(symmetrize_edges(edges_df))
            .filter(target > source)
            .select(target.alias("source"), min_neighbour.alias("target"))
        )
        small_star_df = _with_min_neighbour(large_star_df).select(
            F.when(target == min_neighbour, source).otherwise(target).alias("source"),
            min_neighbour.alias("target"),
        )
        edges_df = pin(small_star_df.distinct())
        # Convergence check: in a star, every node with an outgoing edge has degree 1.
        degrees_df = (
            symmetrize_edges(edges_df)
            .groupBy("source")
            .agg(F.count("*").alias("n_edges"), F.min("target").alias("nearest"))
        )
        if degrees_df.filter(
            (F.col("nearest") < source) & (F.col("n_edges") > 1)
        ).isEmpty():
            return degrees_df.select(
                source.alias("node"), F.least("source", "nearest").alias("component")
            )


def find_shortest_paths(edges_df: DataFrame, destination: str) -> DataFrame:
    """Return the `cost`, `hops` and `next` node of each `node`'s shortest path to `destination`.

    Paths are ranked by cost, then by hops, and unreachable nodes are omitted. Edges are undirected
    with non-negative `cost`. Each iteration extends only the paths improved by the previous one
    (Bellman-Ford), so the iteration count is the maximum number of hops in any shortest path.
    """
    edges_df = pin(symmetrize_edges(edges_df).filter(F.col("source") != destination))

    def build_path_columns(cost, hops, improved: bool) -> list:
        path = F.struct(
            cost.alias("cost"), hops.alias("hops"), F.col("target").alias("next")
        )
        return [
            F.col("source").alias("node"),
            path.alias("path"),
            F.lit(improved).alias("improved"),
        ]

    candidates_df = edges_df.filter(F.col("target") == destination).select(
        *build_path_columns(F.col("cost"), F.lit(1), True)
    )
    while True:
        best_paths_df = pin(
            candidates_df.groupBy("node")
            .agg(F.min(F.struct("path", "improved")).alias("best"))
            .select("node", "best.*")
        )
        frontier_df = best_paths_df.filter("improved").select(
            F.col("node").alias("target"), "path"
        )
        if frontier_df.isEmpty():
            return best_paths_df.select("node", "path.*")
        extended_paths_df = salted_join(
            edges_df, frontier_df, "target", "source"
        ).select(
            *build_path_columns(
                F.col("cost") + F.col("path.cost"), F.col("path.hops") + 1, True
            )
        )
        candidates_df = best_paths_df.withColumn("improved", F.lit(False)).unionByName(
            extended_paths_df
        )
