"""Top-k cuts and confidence filters on titled pairs.

The cut is a ``row_number`` window limited to ``n``; Spark plans it as a
``WindowGroupLimit`` before and after the shuffle, so even one huge anchor
group (all ``Unknown`` anchors, say) only ships ``n`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.scoring import at_least

TOP_N = 10
MIN_COUNT = 50
MIN_SCORE = 0.95


def top_neighbors(titled: DataFrame, n: int = TOP_N, by: str = "title_a") -> DataFrame:
    """Keep the ``n`` best rows per ``by`` group, adding ``rank``.

    Order: score descending, then movie_b, then movie_a ascending, so equal
    scores get a stable order and ties never extend the cut.
    """
    w = Window.partitionBy(by).orderBy(F.col("score").desc(), F.col("movie_b"), F.col("movie_a"))
    return (titled.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= n))


def filter_confident(ranked: DataFrame, min_count: int = MIN_COUNT,
                     min_score: float = MIN_SCORE) -> DataFrame:
    """Keep ``co_count >= min_count`` and ``score >= min_score`` (applied after the cut)."""
    return ranked.where((F.col("co_count") >= F.lit(min_count))
                        & at_least(F.col("score"), min_score))


def mirrored(similarities: DataFrame) -> DataFrame:
    """Both directions of each pair: (anchor_id, neighbor_id, score, co_count).

    A two-element generator rather than a union, so the similarity table is
    computed once and read in a single pass.
    """
    both = F.array(
        F.struct(F.col("movie_a").alias("anchor_id"), F.col("movie_b").alias("neighbor_id")),
        F.struct(F.col("movie_b").alias("anchor_id"), F.col("movie_a").alias("neighbor_id")))
    return similarities.select(F.inline(both), "score", "co_count")


def top_per_anchor(directed: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per anchor_id: score desc, co_count desc, neighbor_id asc; keep ``rank <= n``."""
    w = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), F.col("co_count").desc(),
                                                F.col("neighbor_id"))
    return (directed.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= n))
