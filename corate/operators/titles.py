"""Attaching catalog titles to id-level pairs.

The catalog does not grow with rating volume (tens of thousands of titles), so
the planner broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``; above that it falls back to a
shuffled join.  It must hold one row per id, or the join would fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def title_lookup(catalog: DataFrame) -> DataFrame:
    """(movie_id, title) with one row per id, as the pair lookups need."""
    return catalog.select("movie_id", "title")


def attach_titles(pairs: DataFrame, catalog: DataFrame, default: str = UNKNOWN,
                  left: str = "movie_a", right: str = "movie_b",
                  left_title: str = "title_a", right_title: str = "title_b") -> DataFrame:
    """Add both titles; a missing id or null title becomes ``default``.

    Every input row is kept exactly once (left outer joins on a unique key).
    """
    names = title_lookup(catalog)
    ta = names.select(F.col("movie_id").alias("_ida"), F.col("title").alias("_ta"))
    tb = names.select(F.col("movie_id").alias("_idb"), F.col("title").alias("_tb"))
    return (pairs
            .join(ta, F.col(left) == F.col("_ida"), "left")
            .join(tb, F.col(right) == F.col("_idb"), "left")
            .withColumn(left_title, F.coalesce(F.col("_ta"), F.lit(default)))
            .withColumn(right_title, F.coalesce(F.col("_tb"), F.lit(default)))
            .drop("_ida", "_idb", "_ta", "_tb"))
