"""Graph views of the similarity table: connected clusters and centrality.

Both are iterative DataFrame jobs.  Each round is a join of the current
vertex values with the edge list and an aggregation by vertex; the value
table is checkpointed to the shared checkpoint folder every few rounds so
the lineage (and a recomputation after an executor loss) stays short.  The
edge list is bounded by the similarity table and persisted across rounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.operators import components
from corate.plans.similarity import MOVIE_SIMILARITIES_SQL, item_similarities
from corate.session import checkpoint_root, materialized
from corate.sources import tables

ROUNDS_PER_CHECKPOINT = 12
MAX_ROUNDS = 10_000
DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-9


def undirected_edges(similarities: DataFrame) -> DataFrame:
    """(src, dst) in both directions for every similarity row."""
    both = F.array(F.struct(F.col("movie_a").alias("src"), F.col("movie_b").alias("dst")),
                   F.struct(F.col("movie_b").alias("src"), F.col("movie_a").alias("dst")))
    return similarities.select(F.inline(both)).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(movie_id, component): the smallest vertex id reachable from each vertex."""
    return components.connected_components(edges, "src", "dst").withColumnRenamed("vertex", "movie_id")


def similarity_graph_components(spark: SparkSession, folder: str, min_count: int = 50) -> DataFrame:
    """Connected clusters of the confident similarity graph (co_count >= ``min_count``)."""
    sims = item_similarities(tables.ratings(spark, folder)).where(F.col("co_count") >= min_count)
    comp = connected_components(undirected_edges(sims))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("movie_id", "component", "component_size")


def pagerank(edges: DataFrame, damping: float = DAMPING,
             tolerance: float = PAGERANK_TOLERANCE) -> DataFrame:
    """(movie_id, degree, pagerank) by power iteration on an undirected edge list.

    Iterates until the L1 change of the rank vector falls below ``tolerance``.
    Every vertex has at least one edge, so no rank mass is lost.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    n = degrees.count()
    out = (edges.join(degrees, "src").select("src", "dst", (1.0 / F.col("degree")).alias("share"))
           .repartition("src").persist(StorageLevel.MEMORY_AND_DISK))
    # Start from degree-proportional ranks: on an undirected graph they are
    # close to the stationary vector, so fewer rounds reach the tolerance.
    total_degree = degrees.agg(F.sum("degree")).first()[0]
    ranks = degrees.select(F.col("src").alias("movie_id"),
                           (F.col("degree") / F.lit(float(total_degree))).alias("pr")).checkpoint()
    base = (1.0 - damping) / n
    for _ in range(0, MAX_ROUNDS, ROUNDS_PER_CHECKPOINT):
        current = ranks
        for _ in range(ROUNDS_PER_CHECKPOINT):
            current = (out.join(current.withColumnRenamed("movie_id", "src"), "src")
                       .groupBy("dst").agg(F.sum(F.col("pr") * F.col("share")).alias("inflow"))
                       .select(F.col("dst").alias("movie_id"),
                               (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("pr")))
        current = current.checkpoint()
        change = (current.alias("c").join(ranks.alias("r"), "movie_id")
                  .agg(F.sum(F.abs(F.col("c.pr") - F.col("r.pr")))).first()[0])
        ranks = current
        if change < tolerance:
            out.unpersist()
            return (ranks.join(degrees.withColumnRenamed("src", "movie_id"), "movie_id")
                    .select("movie_id", "degree", F.col("pr").alias("pagerank")))
    raise RuntimeError("pagerank did not converge")


def similarity_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Centrality of each movie in the graph of all kept similarity pairs."""
    edges = undirected_edges(item_similarities(tables.ratings(spark, folder)))
    return pagerank(materialized(edges, "similarity-edges"))


# Reference SQL (DuckDB dialect): reachability by recursion, smallest id per component.


SIMILARITY_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE s AS (SELECT movie_a, movie_b FROM (""" + MOVIE_SIMILARITIES_SQL + """) x WHERE co_count >= 50),
e AS (SELECT movie_a AS src, movie_b AS dst FROM s UNION SELECT movie_b, movie_a FROM s),
reach(src, dst) AS (
  SELECT DISTINCT src, src FROM e
  UNION
  SELECT r.src, e.dst FROM reach r JOIN e ON e.src = r.dst),
comp AS (SELECT src AS movie_id, min(dst) AS component FROM reach GROUP BY src)
SELECT movie_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
