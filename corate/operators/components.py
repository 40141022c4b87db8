"""Connected components of an undirected edge list, in few rounds on any graph.

Alternating star contraction: each round first hangs every larger neighbour of
a vertex on the smallest vertex it can see, then every smaller one.  Paths
shorten by a constant factor per round, so a chain of n vertices takes about
log n rounds instead of n.  The smallest neighbour is a partial minimum; it is
sent to all tasks for vertices with very many edges and joined back by shuffling
for the others, so no task gets all edges of such a vertex.  Every round is
stored in the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.joins import LIGHT_ROWS, join_spread
from corate.session import materialized


def _hang(edges: DataFrame, n_edges: int, light: int) -> DataFrame:
    """(u, v) -> (u, v, m), with m the smallest of u and all v that u sees."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    return join_spread(edges, least, ["u"], n_edges, light_rows=light).select("u", "v", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame, n_edges: int, light: int) -> DataFrame:
    both = edges.select(F.inline(F.array(F.struct("u", "v"),
                                         F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    return (_hang(both, 2 * n_edges, light).where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame, n_edges: int, light: int) -> DataFrame:
    """Expects u > v in every edge."""
    hung = _hang(edges, n_edges, light)
    return (hung.select(F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                         F.struct(F.col("u"), F.col("m").alias("v")))))
            .where(F.col("u") != F.col("v")).distinct())


def _print_of(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str, light_rows: int = LIGHT_ROWS) -> DataFrame:
    """(vertex, component) for every vertex with an edge to another one.

    ``component`` is the smallest vertex reachable.  Self-loops, nulls and
    repeated edges are ignored; an edge list without edges gives no rows.
    Vertices with more than ``light_rows`` edges are spread over several tasks.
    """
    current = materialized(edges.where(F.col(a) != F.col(b))
                           .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    seen = _print_of(current)
    while seen[0]:
        # A star has at most one edge per edge that it was made of.
        large = _large_star(current, seen[0], light_rows)
        if 2 * seen[0] > light_rows:
            large = materialized(large, "edges")
        current = materialized(_small_star(large, seen[0], light_rows), "edges")
        now = _print_of(current)
        if now == seen:
            break
        seen = now
    return current.select(F.inline(F.array(
        F.struct(F.col("u").alias("vertex"), F.col("v").alias("component")),
        F.struct(F.col("v").alias("vertex"), F.col("v").alias("component"))))).distinct()
