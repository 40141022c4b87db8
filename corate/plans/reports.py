"""Reports over ratings, the catalog and the similarity results.

Each report is one aggregation plan.  Per-key counts use partial aggregation,
so a hot movie or user is combined on the map side; distinct counts are
planned by Spark as a two-level aggregation keyed by (group, value), which
spreads a hot group over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.functions.calendar import utc_date, utc_month
from corate.operators import cleaning, pairs, ranking, similarity, titles
from corate.plans.ingest import READ_CATALOG_COLON_SQL
from corate.plans.similarity import (
    COSINE_SCORES_SQL, MOVIE_SIMILARITIES_SQL, NEIGHBOR_COLUMNS, SIMILAR_MOVIES_SQL,
    SIMILARITY_COLUMNS, TITLED_SIMILARITIES_SQL, item_similarities, similar_movies)
from corate.session import fresh_work_dir
from corate.sources import catalog_lines, published, stages, tables

UTC = dt.timezone.utc
LATE_AFTER_SECONDS = 86400


def _usable(rating):
    return rating.isNotNull() & ~F.isnan(rating)


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity and mean rating per rated movie, with its catalog title."""
    r = tables.ratings(spark, folder)
    stats = r.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("raters"),
        F.count(F.when(_usable(F.col("rating")), 1)).alias("rated"),
        F.avg(F.when(_usable(F.col("rating")), F.col("rating"))).alias("mean_rating"))
    names = tables.movies(spark, folder).select("movie_id", "title")
    return (stats.join(names, "movie_id", "left")
            .select("movie_id", "title", "rows", "raters", "rated", "mean_rating"))


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, distinct movies, mean rating, half-star use and active period per user."""
    r = tables.ratings(spark, folder)
    usable = _usable(F.col("rating"))
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("movie_id").alias("movies"),
        F.avg(F.when(usable, F.col("rating"))).alias("mean_rating"),
        F.coalesce(F.bool_or(F.when(usable, F.col("rating") != F.floor("rating"))),
                   F.lit(False)).alias("half_stars"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"))


def rating_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per distinct rating value, null and NaN on rows of their own."""
    r = tables.ratings(spark, folder)
    is_nan = F.coalesce(F.isnan("rating"), F.lit(False))
    counts = (r.select(F.when(~is_nan, F.col("rating")).alias("rating"), is_nan.alias("is_nan"))
              .groupBy("rating", "is_nan").agg(F.count(F.lit(1)).alias("rows")))
    total = F.lit(r.count())
    off = F.when(F.col("is_nan"), True).when(F.col("rating").isNull(), False).otherwise(
        (F.col("rating") < 0.5) | (F.col("rating") > 5.0))
    return counts.select("rating", "is_nan", "rows", (F.col("rows") / total).alias("share"),
                         off.alias("off_scale"))


def monthly_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, active users and movies per UTC month of the rating time."""
    r = tables.ratings(spark, folder).where(F.col("rated_at").isNotNull())
    return (r.groupBy(utc_month(F.col("rated_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users"),
                 F.countDistinct("movie_id").alias("movies")))


def late_ratings_report(spark: SparkSession, folder: str,
                        late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC arrival day: rows, rows later than the limit, rows without event time, max delay."""
    r = tables.ratings(spark, folder)
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("rated_at")
    return (r.groupBy(utc_date(F.col("arrived_at")).alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(delay_us > F.lit(late_after_seconds * 1_000_000), 1)).alias("late"),
                 F.count(F.when(F.col("rated_at").isNull(), 1)).alias("no_event_time"),
                 F.max(delay_us).alias("_max_us"))
            .withColumn("max_delay_seconds", (F.col("_max_us") / F.lit(1_000_000)).cast("bigint"))
            .drop("_max_us"))


def exact_duplicate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows delivered two or more times, identical in every column."""
    cols = ["user_id", "movie_id", "rating", "rated_at", "arrived_at"]
    return (tables.ratings(spark, folder).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def latest_rating_per_user_movie(spark: SparkSession, folder: str) -> DataFrame:
    """The current rating of each user for each movie."""
    return cleaning.latest_ratings(tables.ratings(spark, folder))


def ratings_of_unknown_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movie ids missing from the catalog, with their rating volume."""
    r = tables.ratings(spark, folder)
    known = tables.movies(spark, folder).select("movie_id")
    return (r.join(known, "movie_id", "left_anti")
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users"),
                 F.min("rated_at").alias("first_rated"), F.max("rated_at").alias("last_rated")))


def shared_title_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Titles held by two or more catalog ids, compared exactly."""
    m = tables.movies(spark, folder).where(F.col("title").isNotNull())
    return (m.groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
            .where(F.col("n_ids") >= 2)
            .select("title", "n_ids", "movie_ids"))


def pair_workload_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct movies and co-ratings each user's history produces."""
    rated = pairs.rated_rows(tables.ratings(spark, folder))
    per_movie = rated.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("k"))
    return (per_movie.groupBy("user_id")
            .agg(F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_movies"),
                 F.sum(F.col("k") * F.col("k")).alias("_sq"))
            .select("user_id", "n_rows", "n_movies",
                    ((F.col("n_rows") * F.col("n_rows") - F.col("_sq")) / 2).cast("bigint")
                    .alias("co_ratings")))


def neighbor_counts_per_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Size, score range and count range of each anchor title's final list."""
    return (similar_movies(spark, folder).groupBy("title_a")
            .agg(F.count(F.lit(1)).alias("neighbors"), F.max("score").alias("best_score"),
                 F.min("score").alias("worst_score"), F.min("co_count").alias("min_co_count"),
                 F.max("co_count").alias("max_co_count")))


def mirrored_neighbors(spark: SparkSession, folder: str, n: int = ranking.TOP_N,
                       min_count: int = ranking.MIN_COUNT) -> DataFrame:
    """Top similar movies for every movie in both directions of each pair."""
    sims = item_similarities(tables.ratings(spark, folder))
    top = ranking.top_per_anchor(ranking.mirrored(sims), n).where(F.col("co_count") >= min_count)
    titled = titles.attach_titles(top, tables.movies(spark, folder), left="anchor_id",
                                  right="neighbor_id", left_title="anchor_title",
                                  right_title="neighbor_title")
    return titled.select("anchor_id", "neighbor_id", "anchor_title", "neighbor_title",
                         "score", "co_count", "rank")


def neighbors_of(similarities: DataFrame, catalog: DataFrame, movie_id: int,
                 n: int = ranking.TOP_N) -> DataFrame:
    """The ``n`` most similar movies of one id, on either side of its pairs.

    Both filters reach the stored similarity table as pushed-down predicates.
    """
    directed = ranking.mirrored(similarities).where(F.col("anchor_id") == F.lit(movie_id))
    top = ranking.top_per_anchor(directed, n)
    names = titles.title_lookup(catalog)
    return (top.join(names.withColumnRenamed("movie_id", "neighbor_id"), "neighbor_id", "left")
            .select("neighbor_id",
                    F.coalesce(F.col("title"), F.lit(titles.UNKNOWN)).alias("neighbor_title"),
                    "score", "co_count", "rank"))


def similarities_of(ratings: DataFrame, movie_id: int) -> DataFrame:
    """The rows of the similarity table that name one movie, from the ratings of its raters alone."""
    rated = pairs.weighted_ratings(pairs.rated_rows(ratings))
    own = rated.where(F.col("movie_id") == movie_id).select(
        "user_id", F.col("rating").alias("own"), F.col("weight").alias("own_weight"))
    first = F.col("movie_id") < movie_id
    co_ratings = rated.where(F.col("movie_id") != movie_id).join(own, "user_id").select(
        F.least("movie_id", F.lit(movie_id)).alias("movie_a"), F.greatest("movie_id", F.lit(movie_id)).alias("movie_b"),
        F.when(first, F.col("rating")).otherwise(F.col("own")).alias("rating_a"),
        F.when(first, F.col("own")).otherwise(F.col("rating")).alias("rating_b"),
        (F.col("weight") * F.col("own_weight")).alias("weight"))
    scored = similarity.cosine_scores(pairs.pair_sums(co_ratings))
    return similarity.round_scores(similarity.filter_similar(scored)).select(*SIMILARITY_COLUMNS)


def neighbors_of_movie(spark: SparkSession, folder: str, movie_id: int | None = None) -> DataFrame:
    """Neighbors of one movie; by default the most-rated movie of the folder."""
    r = tables.ratings(spark, folder)
    if movie_id is None:
        movie_id = (r.groupBy("movie_id").count()
                    .orderBy(F.col("count").desc(), F.col("movie_id")).first()["movie_id"])
    return neighbors_of(similarities_of(r, movie_id), tables.movies(spark, folder), movie_id)


def top_similar_pairs_overall(spark: SparkSession, folder: str, n: int = 100,
                              min_count: int = ranking.MIN_COUNT) -> DataFrame:
    """The ``n`` most similar pairs of the whole table, a global top-k.

    ``orderBy().limit()`` is planned as ``TakeOrderedAndProject``: each task
    keeps its own top ``n`` and only those reach the final merge.
    """
    sims = item_similarities(tables.ratings(spark, folder)).where(F.col("co_count") >= min_count)
    top = (sims.orderBy(F.col("score").desc(), F.col("co_count").desc(), "movie_a", "movie_b")
           .limit(n))
    w = Window.orderBy(F.col("score").desc(), F.col("co_count").desc(), "movie_a", "movie_b")
    ranked = top.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return titles.attach_titles(ranked, tables.movies(spark, folder)).select(*NEIGHBOR_COLUMNS)


def genre_pair_similarity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Final similar pairs counted per (genre of movie_a, genre of movie_b).

    Scores carry four decimals, so the mean is taken over whole ten-thousandths:
    the sum is exact and the mean does not depend on the order of addition.
    """
    final = similar_movies(spark, folder)
    genres = tables.movies(spark, folder).select(
        "movie_id", F.split(F.col("genres"), "[|]", -1).alias("genre_list"))
    ga = genres.select(F.col("movie_id").alias("movie_a"), F.col("genre_list").alias("_ga"))
    gb = genres.select(F.col("movie_id").alias("movie_b"), F.col("genre_list").alias("_gb"))
    unknown = F.array(F.lit("unknown"))
    return (final.join(ga, "movie_a", "left").join(gb, "movie_b", "left")
            .select("score", F.explode(F.coalesce("_ga", unknown)).alias("genre_a"),
                    F.coalesce("_gb", unknown).alias("_gb"))
            .select("score", "genre_a", F.explode("_gb").alias("genre_b"))
            .groupBy("genre_a", "genre_b")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 (F.sum(F.round(F.col("score") * 10000)) / F.count(F.lit(1)) / 10000)
                 .alias("mean_score")))


# Threshold grid of the tuning sweep: count_above x score_above x min_count.
SWEEP_COUNT_ABOVE = (5, 10, 20)
SWEEP_SCORE_ABOVE = (0.90, 0.92, 0.95)
SWEEP_MIN_COUNT = (20, 50)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs and final rows for every threshold combination, from one scoring pass.

    Pairs are scored once at the loosest thresholds; each scored pair is then
    fanned out to the grid cells it passes (a generator over a fixed 18-cell
    grid, not a join), and the per-cell top-ten windows and counts run in the
    same plan.
    """
    loose = similarity.filter_similar(
        similarity.cosine_scores(pairs.pair_stats(tables.ratings(spark, folder))),
        min(SWEEP_COUNT_ABOVE), min(SWEEP_SCORE_ABOVE))
    scored = loose.select("movie_a", "movie_b", F.col("score").alias("raw_score"),
                          F.round("score", similarity.SCORE_DIGITS).alias("score"), "co_count")
    titled = titles.attach_titles(scored, tables.movies(spark, folder))
    grid = F.array(*[F.struct(F.lit(c).cast("bigint").alias("count_above"),
                              F.lit(s).alias("score_above"),
                              F.lit(m).cast("bigint").alias("min_count"))
                     for c in SWEEP_COUNT_ABOVE for s in SWEEP_SCORE_ABOVE for m in SWEEP_MIN_COUNT])
    cells = (titled.select("*", F.inline(grid))
             .where((F.col("co_count") > F.col("count_above"))
                    & (F.col("raw_score") > F.col("score_above"))))
    keys = ["count_above", "score_above", "min_count"]
    w = Window.partitionBy(*keys, "title_a").orderBy(F.col("score").desc(), "movie_b", "movie_a")
    final = (cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= ranking.TOP_N)
             .where((F.col("co_count") >= F.col("min_count")) & (F.col("score") >= F.col("score_above")))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("final_rows"),
                                 F.countDistinct("title_a").alias("anchors")))
    counted = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("similar_pairs"))
    all_cells = spark.createDataFrame(
        [(c, s, m) for c in SWEEP_COUNT_ABOVE for s in SWEEP_SCORE_ABOVE for m in SWEEP_MIN_COUNT],
        "count_above bigint, score_above double, min_count bigint")
    return (all_cells.join(counted, keys, "left").join(final, keys, "left")
            .select(*keys, F.coalesce("similar_pairs", F.lit(0)).cast("bigint").alias("similar_pairs"),
                    F.coalesce("final_rows", F.lit(0)).cast("bigint").alias("final_rows"),
                    F.coalesce("anchors", F.lit(0)).cast("bigint").alias("anchors")))


def merge_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply (movie_id, title) updates to a catalog: (movie_id, title, origin)."""
    old = catalog.select("movie_id", F.col("title").alias("_old"), F.lit(True).alias("_in_old"))
    new = updates.select("movie_id", F.col("title").alias("_new"), F.lit(True).alias("_in_new"))
    both = old.join(new, "movie_id", "full_outer")
    origin = (F.when(F.col("_in_old").isNull(), F.lit("inserted"))
              .when(F.col("_in_new").isNull(), F.lit("kept"))
              .when(F.col("_old").eqNullSafe(F.col("_new")), F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    return both.select("movie_id",
                       F.when(F.col("_in_new").isNotNull(), F.col("_new")).otherwise(F.col("_old"))
                       .alias("title"),
                       origin.alias("origin"))


def merge_catalog_updates(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The catalog with the ``movies.dat`` dump applied, stored and read back."""
    updates = catalog_lines.read_catalog(tables.movie_lines(spark, folder), "colon")
    merged = merge_catalog(tables.movies(spark, folder), updates)
    path = path or fresh_work_dir(spark, "catalog-merged")
    stages.write_stage(merged, path)
    return stages.read_stage(spark, path)


def catalog_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many rated movies and rating rows the catalog titles, before and after the dump."""
    per_movie = tables.ratings(spark, folder).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"))
    catalog = tables.movies(spark, folder)
    updates = catalog_lines.read_catalog(tables.movie_lines(spark, folder), "colon")
    merged = merge_catalog(catalog, updates)
    before = catalog.where(F.col("title").isNotNull()).select("movie_id", F.lit(True).alias("_b"))
    after = merged.where(F.col("title").isNotNull()).select("movie_id", F.lit(True).alias("_a"))
    joined = per_movie.join(before, "movie_id", "left").join(after, "movie_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("rated_movies"),
        F.count("_b").alias("in_catalog"),
        F.count("_a").alias("in_merged"),
        F.coalesce(F.sum(F.when(F.col("_b").isNull(), F.col("rows"))), F.lit(0)).cast("bigint")
        .alias("rows_unknown"),
        F.coalesce(F.sum(F.when(F.col("_a").isNull(), F.col("rows"))), F.lit(0)).cast("bigint")
        .alias("rows_unknown_after_merge"))


UPSERT_CUTOFF = dt.datetime(2023, 1, 1, tzinfo=UTC)


def upsert_ratings(batch: DataFrame, table: str, path: str) -> DataFrame:
    """Merge ``batch`` into the current ratings stored as ``table``.

    The merged rows are stored below ``path`` and then take the place of the old
    ones; a failed merge leaves the table as it was.  The same batch can be merged
    again without changing a row.
    """
    return published.replace_table(cleaning.merge_latest(batch.sparkSession.table(table), batch), table, path)


def upsert_ratings_batch(spark: SparkSession, folder: str, cutoff: dt.datetime = UPSERT_CUTOFF,
                         path: str | None = None, table: str = "current_ratings") -> DataFrame:
    """Store the current ratings of rows arrived before ``cutoff``, then merge the rest into them."""
    r = tables.ratings(spark, folder)
    path = path or fresh_work_dir(spark, "current-ratings")
    before = F.col("arrived_at") < F.lit(cutoff)
    published.replace_table(cleaning.latest_ratings(r.where(before)), table, path)
    return upsert_ratings(r.where(~before), table, path)


# Reference SQL (DuckDB dialect).

_USABLE = "rating IS NOT NULL AND NOT isnan(rating)"

MOVIE_RATING_STATS_SQL = f"""
SELECT r.movie_id, m.title, count(*) AS rows, count(DISTINCT r.user_id) AS raters,
       count(*) FILTER (WHERE {_USABLE}) AS rated,
       avg(rating) FILTER (WHERE {_USABLE}) AS mean_rating
FROM ratings r LEFT JOIN movies m USING (movie_id)
GROUP BY r.movie_id, m.title
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS rows, count(DISTINCT movie_id) AS movies,
       avg(rating) FILTER (WHERE {_USABLE}) AS mean_rating,
       coalesce(bool_or(rating <> floor(rating)) FILTER (WHERE {_USABLE}), false) AS half_stars,
       min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM ratings GROUP BY user_id
"""

RATING_VALUE_HISTOGRAM_SQL = """
WITH c AS (
  SELECT CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         coalesce(isnan(rating), false) AS is_nan, count(*) AS rows
  FROM ratings GROUP BY 1, 2)
SELECT rating, is_nan, rows, rows / sum(rows) OVER () AS share,
       CASE WHEN is_nan THEN true WHEN rating IS NULL THEN false
            ELSE rating < 0.5 OR rating > 5.0 END AS off_scale
FROM c
"""

MONTHLY_RATING_COUNTS_SQL = """
SELECT CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS rows,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""

LATE_RATINGS_REPORT_SQL = """
SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(rated_at) > 86400000000) AS late,
       count(*) FILTER (WHERE rated_at IS NULL) AS no_event_time,
       CAST(trunc(max(epoch_us(arrived_at) - epoch_us(rated_at)) / 1000000.0) AS BIGINT)
         AS max_delay_seconds
FROM ratings GROUP BY 1
"""

EXACT_DUPLICATE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, arrived_at, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2
"""

LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT user_id, movie_id, rating, rated_at, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
             ORDER BY rated_at DESC NULLS LAST, arrived_at DESC, rating DESC NULLS LAST) AS rn
  FROM ratings) x
WHERE rn = 1
"""

UPSERT_RATINGS_BATCH_SQL = LATEST_RATING_PER_USER_MOVIE_SQL

RATINGS_OF_UNKNOWN_MOVIES_SQL = """
SELECT movie_id, count(*) AS rows, count(DISTINCT user_id) AS users,
       min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
"""

SHARED_TITLE_GROUPS_SQL = """
SELECT title, count(*) AS n_ids, list(movie_id ORDER BY movie_id) AS movie_ids
FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
"""

PAIR_WORKLOAD_BY_USER_SQL = """
WITH k AS (SELECT user_id, movie_id, count(*) AS k FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT user_id, CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS n_movies,
       CAST((sum(k) * sum(k) - sum(k * k)) // 2 AS BIGINT) AS co_ratings
FROM k GROUP BY user_id
"""

NEIGHBOR_COUNTS_PER_ANCHOR_SQL = """
SELECT title_a, count(*) AS neighbors, max(score) AS best_score, min(score) AS worst_score,
       min(co_count) AS min_co_count, max(co_count) AS max_co_count
FROM (""" + SIMILAR_MOVIES_SQL + """) f GROUP BY title_a
"""

MIRRORED_NEIGHBORS_SQL = """
WITH s AS (""" + MOVIE_SIMILARITIES_SQL + """),
d AS (SELECT movie_a AS anchor_id, movie_b AS neighbor_id, score, co_count FROM s
      UNION ALL SELECT movie_b, movie_a, score, co_count FROM s),
k AS (SELECT *, row_number() OVER (PARTITION BY anchor_id
                 ORDER BY score DESC, co_count DESC, neighbor_id) AS rank FROM d)
SELECT anchor_id, neighbor_id, coalesce(ma.title, 'Unknown') AS anchor_title,
       coalesce(mb.title, 'Unknown') AS neighbor_title, score, co_count, rank
FROM k LEFT JOIN movies ma ON ma.movie_id = k.anchor_id
       LEFT JOIN movies mb ON mb.movie_id = k.neighbor_id
WHERE rank <= 10 AND co_count >= 50
"""

NEIGHBORS_OF_MOVIE_SQL = """
WITH s AS (""" + MOVIE_SIMILARITIES_SQL + """),
x AS (SELECT movie_id FROM ratings GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1),
d AS (SELECT movie_b AS neighbor_id, score, co_count FROM s WHERE movie_a = (SELECT movie_id FROM x)
      UNION ALL SELECT movie_a, score, co_count FROM s WHERE movie_b = (SELECT movie_id FROM x)),
k AS (SELECT *, row_number() OVER (ORDER BY score DESC, co_count DESC, neighbor_id) AS rank FROM d)
SELECT neighbor_id, coalesce(m.title, 'Unknown') AS neighbor_title, score, co_count, rank
FROM k LEFT JOIN movies m ON m.movie_id = k.neighbor_id WHERE rank <= 10
"""

TOP_SIMILAR_PAIRS_OVERALL_SQL = """
SELECT movie_a, movie_b, title_a, title_b, score, co_count, rank FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, co_count DESC, movie_a, movie_b) AS rank
  FROM (""" + TITLED_SIMILARITIES_SQL + """) t WHERE co_count >= 50) x
WHERE rank <= 100
"""

GENRE_PAIR_SIMILARITY_SUMMARY_SQL = """
WITH f AS (""" + SIMILAR_MOVIES_SQL + """),
g AS (SELECT movie_id, string_split(genres, '|') AS gl FROM movies),
a AS (SELECT f.score, unnest(coalesce(ga.gl, ['unknown'])) AS genre_a,
             coalesce(gb.gl, ['unknown']) AS gbl
      FROM f LEFT JOIN g ga ON ga.movie_id = f.movie_a LEFT JOIN g gb ON gb.movie_id = f.movie_b),
b AS (SELECT score, genre_a, unnest(gbl) AS genre_b FROM a)
SELECT genre_a, genre_b, count(*) AS pairs,
       sum(round(score * 10000)) / count(*) / 10000 AS mean_score
FROM b GROUP BY 1, 2
"""

THRESHOLD_SWEEP_SQL = """
WITH c AS (""" + COSINE_SCORES_SQL + """),
grid AS (SELECT CAST(ca AS BIGINT) AS count_above, CAST(sa AS DOUBLE) AS score_above,
                CAST(mc AS BIGINT) AS min_count
         FROM (VALUES (5, 0.90, 20), (5, 0.90, 50), (5, 0.92, 20), (5, 0.92, 50), (5, 0.95, 20),
                      (5, 0.95, 50), (10, 0.90, 20), (10, 0.90, 50), (10, 0.92, 20), (10, 0.92, 50),
                      (10, 0.95, 20), (10, 0.95, 50), (20, 0.90, 20), (20, 0.90, 50), (20, 0.92, 20),
                      (20, 0.92, 50), (20, 0.95, 20), (20, 0.95, 50)) v(ca, sa, mc)),
cells AS (SELECT g.count_above, g.score_above, g.min_count, c.movie_a, c.movie_b,
                 round(c.score, 4) AS score, c.co_count
          FROM c JOIN grid g ON c.co_count > g.count_above AND c.score > g.score_above
                             AND NOT isnan(c.score)),
t AS (SELECT cells.*, coalesce(m.title, 'Unknown') AS title_a
      FROM cells LEFT JOIN movies m ON m.movie_id = cells.movie_a),
k AS (SELECT *, row_number() OVER (PARTITION BY count_above, score_above, min_count, title_a
                                   ORDER BY score DESC, movie_b, movie_a) AS rank FROM t),
fin AS (SELECT count_above, score_above, min_count, count(*) AS final_rows,
               count(DISTINCT title_a) AS anchors
        FROM k WHERE rank <= 10 AND co_count >= min_count AND score >= score_above GROUP BY 1, 2, 3),
sp AS (SELECT count_above, score_above, min_count, count(*) AS similar_pairs FROM cells GROUP BY 1, 2, 3)
SELECT g.count_above, g.score_above, g.min_count,
       CAST(coalesce(sp.similar_pairs, 0) AS BIGINT) AS similar_pairs,
       CAST(coalesce(fin.final_rows, 0) AS BIGINT) AS final_rows,
       CAST(coalesce(fin.anchors, 0) AS BIGINT) AS anchors
FROM grid g LEFT JOIN sp USING (count_above, score_above, min_count)
            LEFT JOIN fin USING (count_above, score_above, min_count)
"""

MERGE_CATALOG_UPDATES_SQL = """
SELECT coalesce(m.movie_id, u.movie_id) AS movie_id,
       CASE WHEN u.movie_id IS NOT NULL THEN u.title ELSE m.title END AS title,
       CASE WHEN m.movie_id IS NULL THEN 'inserted' WHEN u.movie_id IS NULL THEN 'kept'
            WHEN m.title IS NOT DISTINCT FROM u.title THEN 'unchanged' ELSE 'updated' END AS origin
FROM movies m FULL OUTER JOIN (""" + READ_CATALOG_COLON_SQL + """) u ON m.movie_id = u.movie_id
"""

CATALOG_COVERAGE_REPORT_SQL = """
WITH pm AS (SELECT movie_id, count(*) AS rows FROM ratings GROUP BY movie_id),
merged AS (""" + MERGE_CATALOG_UPDATES_SQL + """),
j AS (SELECT pm.movie_id, pm.rows,
             EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = pm.movie_id AND m.title IS NOT NULL) AS b,
             EXISTS (SELECT 1 FROM merged x WHERE x.movie_id = pm.movie_id AND x.title IS NOT NULL) AS a
      FROM pm)
SELECT count(*) AS rated_movies, count(*) FILTER (WHERE b) AS in_catalog,
       count(*) FILTER (WHERE a) AS in_merged,
       CAST(coalesce(sum(rows) FILTER (WHERE NOT b), 0) AS BIGINT) AS rows_unknown,
       CAST(coalesce(sum(rows) FILTER (WHERE NOT a), 0) AS BIGINT) AS rows_unknown_after_merge
FROM j
"""


WINDOWED_MOVIE_RATINGS_SQL = """
WITH a AS (SELECT epoch_us(arrived_at) AS arrival, max(epoch_us(rated_at)) AS v FROM ratings GROUP BY 1),
b AS (SELECT arrival, max(v) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM a),
r AS (SELECT ratings.*, b.before FROM ratings JOIN b ON b.arrival = epoch_us(ratings.arrived_at)
      WHERE rated_at IS NOT NULL)
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, movie_id, count(*) AS rows,
       avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS mean_rating
FROM r WHERE NOT coalesce(epoch_us(rated_at) < before - 172800000000, false)
GROUP BY 1, 2
"""
