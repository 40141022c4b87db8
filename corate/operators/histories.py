"""Per-user rating histories.

A history holds one (movie_id, rating) entry per rating row, repeats kept,
sorted by movie id then rating (NaN last).  Copies are collapsed to weighted
entries before the shuffle by user, so the per-user collection is bounded by
the user's distinct (movie, rating) entries; the repeats are restored inside
the row after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.pairs import rated_rows, weighted_ratings


def histories_from_weighted(weighted: DataFrame) -> DataFrame:
    """(user_id, history, n_entries) from (user_id, movie_id, rating, weight)."""
    entries = F.array_sort(F.collect_list(F.struct("movie_id", "rating", "weight")))
    expanded = F.flatten(F.transform(
        F.col("_entries"),
        lambda e: F.array_repeat(F.struct(e["movie_id"].alias("movie_id"),
                                          e["rating"].alias("rating")),
                                 e["weight"].cast("int"))))
    return (weighted.groupBy("user_id").agg(entries.alias("_entries"))
            .select("user_id", expanded.alias("history"))
            .withColumn("n_entries", F.size("history").cast("bigint")))


def user_histories(ratings: DataFrame) -> DataFrame:
    """One history per user with at least one non-null rating (NaN counts)."""
    return histories_from_weighted(weighted_ratings(rated_rows(ratings)))


def history_entries(histories: DataFrame) -> DataFrame:
    """The rows behind stored histories: (user_id, movie_id, rating), repeats kept."""
    return (histories.select("user_id", F.inline("history"))
            .select("user_id", "movie_id", "rating"))
