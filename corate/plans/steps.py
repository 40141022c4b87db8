"""The similarity job's steps as separate queries, for inspection and testing.

Each function runs one stage of the chain ratings -> co-ratings -> pair sums ->
scores -> threshold -> rounding -> titles -> top ten per title over a data
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.functions.scoring import at_least
from corate.operators import histories, pairs, ranking, similarity, titles
from corate.plans.similarity import (
    COSINE_SCORES_SQL, RATED_PAIR_SUMS_SQL, TITLED_SIMILARITIES_SQL,
    TOP_NEIGHBORS_PER_TITLE_SQL, item_similarities, scored_pairs)
from corate.sources import tables


def co_rated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of one user's ratings on two different movies, lower id first."""
    return pairs.co_rated_pairs(tables.ratings(spark, folder))


def user_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's (movie_id, rating) entries, repeats kept, sorted."""
    return histories.user_histories(tables.ratings(spark, folder))


def pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of squares, cross products and co-rating counts per movie pair."""
    return pairs.pair_stats(tables.ratings(spark, folder))


def cosine_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded, unfiltered co-rater cosine of every co-rated pair."""
    return scored_pairs(tables.ratings(spark, folder))


def filter_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs above both thresholds on the raw score, not rounded."""
    return similarity.filter_similar(scored_pairs(tables.ratings(spark, folder)))


def rounded_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair's score rounded half-up to four places, beside the raw score."""
    scored = scored_pairs(tables.ratings(spark, folder))
    return scored.select("movie_a", "movie_b", F.col("score").alias("raw_score"),
                         F.round("score", similarity.SCORE_DIGITS).alias("score"), "co_count")


def attach_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity table with both titles, 'Unknown' for missing ones."""
    sims = item_similarities(tables.ratings(spark, folder))
    return titles.attach_titles(sims, tables.movies(spark, folder))


def _ranked_by_title(spark: SparkSession, folder: str) -> DataFrame:
    sims = item_similarities(tables.ratings(spark, folder))
    return ranking.top_neighbors(titles.attach_titles(sims, tables.movies(spark, folder)))


def top_neighbors_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best titled pairs per anchor title, before the confidence filter."""
    return _ranked_by_title(spark, folder).select(
        "movie_a", "movie_b", "title_a", "title_b", "score", "co_count", "rank")


def neighbor_slots_lost(spark: SparkSession, folder: str) -> DataFrame:
    """Per anchor title: slots the confidence filter empties after the top-ten cut.

    ``would_keep`` counts what filtering before the cut would keep (at most
    ten), which shows how much the cut-then-filter order costs.
    """
    sims = item_similarities(tables.ratings(spark, folder))
    titled = titles.attach_titles(sims, tables.movies(spark, folder))
    confident = (F.col("co_count") >= ranking.MIN_COUNT) & at_least(F.col("score"), ranking.MIN_SCORE)
    ranked = (ranking.top_neighbors(titled)
              .groupBy("title_a")
              .agg(F.count(F.lit(1)).alias("ranked"),
                   F.count(F.when(confident, 1)).alias("kept")))
    would = (titled.where(confident).groupBy("title_a")
             .agg(F.least(F.count(F.lit(1)), F.lit(ranking.TOP_N)).alias("would_keep")))
    return (ranked.join(would, "title_a", "left")
            .select("title_a", "ranked", "kept", (F.col("ranked") - F.col("kept")).alias("lost"),
                    F.coalesce(F.col("would_keep"), F.lit(0)).cast("bigint").alias("would_keep")))


# Reference SQL (DuckDB dialect).

CO_RATED_PAIRS_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL)
SELECT a.user_id, a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS rating_a, b.rating AS rating_b
FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
"""

USER_HISTORIES_SQL = """
SELECT user_id,
       list({'movie_id': movie_id, 'rating': rating} ORDER BY movie_id, rating) AS history,
       count(*) AS n_entries
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


PAIR_STATS_SQL = RATED_PAIR_SUMS_SQL + "SELECT movie_a, movie_b, sum_xx, sum_yy, sum_xy, co_count FROM s"

FILTER_SIMILAR_PAIRS_SQL = """
SELECT * FROM (""" + COSINE_SCORES_SQL + """) c
WHERE co_count > 10 AND score > 0.95e0 AND NOT isnan(score)
"""

ROUNDED_PAIR_SCORES_SQL = """
SELECT movie_a, movie_b, score AS raw_score, round(score, 4) AS score, co_count
FROM (""" + COSINE_SCORES_SQL + """) c
"""

ATTACH_TITLES_SQL = TITLED_SIMILARITIES_SQL

NEIGHBOR_SLOTS_LOST_SQL = """
WITH t AS (""" + TITLED_SIMILARITIES_SQL + """),
k AS (""" + TOP_NEIGHBORS_PER_TITLE_SQL + """),
ranked AS (
  SELECT title_a, count(*) AS ranked,
         count(*) FILTER (WHERE co_count >= 50 AND score >= 0.95e0) AS kept
  FROM k GROUP BY title_a),
would AS (
  SELECT title_a, least(count(*), 10) AS would_keep FROM t
  WHERE co_count >= 50 AND score >= 0.95e0 GROUP BY title_a)
SELECT r.title_a, r.ranked, r.kept, r.ranked - r.kept AS lost,
       CAST(coalesce(w.would_keep, 0) AS BIGINT) AS would_keep
FROM ranked r LEFT JOIN would w USING (title_a)
"""


# Co-rating count bands of the score distribution: lower bounds, in order.
CO_COUNT_BANDS = (1, 2, 5, 11, 20, 50, 100, 500)


def score_distribution(spark: SparkSession, folder: str, width: float = 0.01) -> DataFrame:
    """Pairs per (co-rating band, score bin), to see where thresholds cut.

    band is the largest lower bound in ``CO_COUNT_BANDS`` not above the
    pair's co-rating count; score_bin is the raw score rounded down to a
    multiple of ``width`` (NaN scores get a null bin).  One partial
    aggregation over the pair scores.
    """
    scored = scored_pairs(tables.ratings(spark, folder))
    band = F.lit(CO_COUNT_BANDS[0])
    for lower in CO_COUNT_BANDS[1:]:
        band = F.when(F.col("co_count") >= lower, F.lit(lower)).otherwise(band)
    score_bin = F.when(~F.isnan("score"),
                       F.round(F.floor(F.col("score") / F.lit(width)) * F.lit(width), 6))
    return (scored.groupBy(band.cast("bigint").alias("co_count_band"), score_bin.alias("score_bin"))
            .agg(F.count(F.lit(1)).alias("pairs")))


SCORE_DISTRIBUTION_SQL = """
SELECT CAST(CASE WHEN co_count >= 500 THEN 500 WHEN co_count >= 100 THEN 100 WHEN co_count >= 50 THEN 50
                 WHEN co_count >= 20 THEN 20 WHEN co_count >= 11 THEN 11 WHEN co_count >= 5 THEN 5
                 WHEN co_count >= 2 THEN 2 ELSE 1 END AS BIGINT) AS co_count_band,
       CASE WHEN NOT isnan(score) THEN round(floor(score / 0.01) * 0.01, 6) END AS score_bin,
       count(*) AS pairs
FROM (""" + COSINE_SCORES_SQL + """) c
GROUP BY 1, 2
"""
