"""The similarity table and the ranked similar-title result.

``movie_similarities`` is the id-level table: pairs of movies rated by the
same users, scored by cosine over the co-raters, kept when they have more than
10 co-ratings and a raw score above 0.95, score rounded half-up to 4 places.

``similar_movies`` titles that table, keeps the ten best pairs per anchor
title and only then drops pairs with fewer than 50 co-ratings, so low-count
pairs use up ranking slots before they vanish.  A pair is listed only under its
lower id, never mirrored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corate.operators import pairs, ranking, similarity, titles
from corate.sources import tables

NEIGHBOR_COLUMNS = ["movie_a", "movie_b", "title_a", "title_b", "score", "co_count", "rank"]
SIMILARITY_COLUMNS = ["movie_a", "movie_b", "score", "co_count"]


def scored_pairs(ratings: DataFrame) -> DataFrame:
    """Unrounded, unfiltered cosine scores of every co-rated pair."""
    return similarity.cosine_scores(pairs.pair_stats(ratings))


def item_similarities(ratings: DataFrame, count_above: int = similarity.COUNT_ABOVE,
                      score_above: float = similarity.SCORE_ABOVE,
                      digits: int = similarity.SCORE_DIGITS) -> DataFrame:
    """(movie_a, movie_b, score, co_count): thresholded on the raw score, then rounded."""
    kept = similarity.filter_similar(scored_pairs(ratings), count_above, score_above)
    return similarity.round_scores(kept, digits).select(*SIMILARITY_COLUMNS)


def rank_similarities(similarities: DataFrame, catalog: DataFrame, n: int = ranking.TOP_N,
                      min_count: int = ranking.MIN_COUNT, min_score: float = ranking.MIN_SCORE,
                      by: str = "title_a") -> DataFrame:
    """Title a similarity table, cut to ``n`` per ``by`` group, then confidence-filter."""
    titled = titles.attach_titles(similarities, catalog)
    ranked = ranking.top_neighbors(titled, n=n, by=by)
    return ranking.filter_confident(ranked, min_count, min_score).select(*NEIGHBOR_COLUMNS)


def similar_items(ratings: DataFrame, catalog: DataFrame, n: int = ranking.TOP_N,
                  count_above: int = similarity.COUNT_ABOVE,
                  score_above: float = similarity.SCORE_ABOVE,
                  min_count: int = ranking.MIN_COUNT, min_score: float = ranking.MIN_SCORE,
                  by: str = "title_a") -> DataFrame:
    """The whole ranking as one lazy plan: pairs -> sums -> score -> filter -> round
    -> titles -> top ``n`` per anchor -> confidence filter."""
    sims = item_similarities(ratings, count_above, score_above)
    return rank_similarities(sims, catalog, n, min_count, min_score, by)


# Query functions over a data folder.

def movie_similarities(spark: SparkSession, folder: str) -> DataFrame:
    """The id-level similarity table of a folder's ratings."""
    return item_similarities(tables.ratings(spark, folder))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked similar titles of a folder's ratings and catalog."""
    return similar_items(tables.ratings(spark, folder), tables.movies(spark, folder))


def top_neighbors_per_movie_id(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking grouped by anchor movie id, so ids sharing a title keep separate lists."""
    return similar_items(tables.ratings(spark, folder), tables.movies(spark, folder),
                         by="movie_a")


# Reference SQL (DuckDB dialect) stating the same results over tables
# registered under their names.

RATED_PAIR_SUMS_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
s AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
         sum(a.rating * a.rating) AS sum_xx, sum(b.rating * b.rating) AS sum_yy,
         sum(a.rating * b.rating) AS sum_xy, count(*) AS co_count
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY 1, 2)
"""

COSINE_SCORES_SQL = RATED_PAIR_SUMS_SQL + """
SELECT movie_a, movie_b,
       CASE WHEN sqrt(sum_xx) * sqrt(sum_yy) = 0 THEN 0.0
            ELSE sum_xy / (sqrt(sum_xx) * sqrt(sum_yy)) END AS score,
       co_count
FROM s
"""

MOVIE_SIMILARITIES_SQL = """
SELECT movie_a, movie_b, round(score, 4) AS score, co_count
FROM (""" + COSINE_SCORES_SQL + """) c
WHERE co_count > 10 AND score > 0.95e0 AND NOT isnan(score)
"""

TITLED_SIMILARITIES_SQL = """
SELECT p.movie_a, p.movie_b, p.score, p.co_count,
       coalesce(ma.title, 'Unknown') AS title_a, coalesce(mb.title, 'Unknown') AS title_b
FROM (""" + MOVIE_SIMILARITIES_SQL + """) p
LEFT JOIN movies ma ON ma.movie_id = p.movie_a
LEFT JOIN movies mb ON mb.movie_id = p.movie_b
"""

TOP_NEIGHBORS_PER_TITLE_SQL = """
SELECT movie_a, movie_b, title_a, title_b, score, co_count, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY title_a ORDER BY score DESC, movie_b, movie_a) AS rank
  FROM (""" + TITLED_SIMILARITIES_SQL + """) t) x
WHERE rank <= 10
"""

SIMILAR_MOVIES_SQL = """
SELECT * FROM (""" + TOP_NEIGHBORS_PER_TITLE_SQL + """) k
WHERE co_count >= 50 AND score >= 0.95e0
"""

TOP_NEIGHBORS_PER_MOVIE_ID_SQL = """
SELECT movie_a, movie_b, title_a, title_b, score, co_count, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_a ORDER BY score DESC, movie_b, movie_a) AS rank
  FROM (""" + TITLED_SIMILARITIES_SQL + """) t) x
WHERE rank <= 10 AND co_count >= 50 AND score >= 0.95e0
"""
