"""Alternative similarity measures and approximate sizing queries.

All measures reuse the blocked self-join of ``operators.pairs``, so heavy
users and copies are handled the same way as in the main score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.functions.scoring import cosine
from corate.operators import cleaning, pairs, ranking, similarity, titles
from corate.sources import tables

MIN_CO_RATERS = 10


def _latest_usable(spark: SparkSession, folder: str) -> DataFrame:
    latest = cleaning.usable_latest(tables.ratings(spark, folder))
    return latest.select("user_id", "movie_id", "rating", F.lit(1).cast("bigint").alias("weight"))


def _partitions(spark: SparkSession, folder: str) -> int:
    """Tasks for pairing the current ratings; all ratings are counted, which needs no choice of the latest."""
    return pairs.pair_partitions(pairs.rated_rows(tables.ratings(spark, folder)))


def whole_column_cosine(spark: SparkSession, folder: str,
                        count_above: int = MIN_CO_RATERS) -> DataFrame:
    """Cosine with norms over every rater of each movie (the textbook variant).

    Pair cross products come from the co-rating join; the per-movie norms are
    one small aggregate (one row per movie) joined to both ends.
    """
    entries = _latest_usable(spark, folder)
    sums = (pairs.sum_pairs(entries, F.sum(F.col("rating_a") * F.col("rating_b")).alias("sum_xy"),
                            F.count(F.lit(1)).alias("co_count"), partitions=_partitions(spark, folder))
            .where(F.col("co_count") > count_above))
    norms = entries.groupBy("movie_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("nn"))
    na = norms.select(F.col("movie_id").alias("movie_a"), F.col("nn").alias("nn_a"))
    nb = norms.select(F.col("movie_id").alias("movie_b"), F.col("nn").alias("nn_b"))
    den = F.sqrt("nn_a") * F.sqrt("nn_b")
    return (sums.join(na, "movie_a").join(nb, "movie_b")
            .select("movie_a", "movie_b",
                    F.when(den == 0, F.lit(0.0)).otherwise(F.col("sum_xy") / den).alias("score"),
                    "co_count"))


def pearson_movie_similarity(spark: SparkSession, folder: str,
                             count_above: int = MIN_CO_RATERS) -> DataFrame:
    """Mean-centred correlation over the co-raters of each pair; null for a zero denominator.

    Computed from additive sums: n*Sxy - Sx*Sy over the root of
    (n*Sxx - Sx^2) * (n*Syy - Sy^2), which equals the centred form.
    """
    x, y = F.col("rating_a"), F.col("rating_b")
    sums = (pairs.sum_pairs(_latest_usable(spark, folder),
                            F.count(F.lit(1)).alias("co_count"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                            F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"),
                            partitions=_partitions(spark, folder))
            .where(F.col("co_count") > count_above))
    n = F.col("co_count").cast("double")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    den = F.sqrt(vx * vy)
    return sums.select("movie_a", "movie_b",
                       F.when(den > 0, cov / den).alias("correlation"), "co_count")


def neighbors_by_correlation(ratings: DataFrame, catalog: DataFrame, n: int = ranking.TOP_N,
                             count_above: int = MIN_CO_RATERS, min_count: int = ranking.MIN_COUNT) -> DataFrame:
    """The ten best pairs per anchor title by mean-centred correlation over all co-ratings.

    Pairs with a constant, NaN or infinite side have no correlation and are left
    out.  Ratings are moved to start at zero first: that changes no correlation
    but keeps the sums small, so a constant added to every rating has no effect.
    """
    rated = pairs.rated_rows(ratings)
    finite = F.abs("rating") < float("inf")
    lowest = rated.where(finite).agg(F.min("rating")).first()[0] or 0.0
    moved = pairs.weighted_ratings(rated).withColumn("rating", F.col("rating") - F.lit(lowest))
    w, x, y = F.col("weight").cast("double"), F.col("rating_a"), F.col("rating_b")
    sums = (pairs.sum_pairs(moved, F.sum("weight").cast("bigint").alias("co_count"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
                            F.sum(w * x * x).alias("sxx"), F.sum(w * y * y).alias("syy"), F.sum(w * x * y).alias("sxy"),
                            ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varied"), partitions=pairs.pair_partitions(rated))
            .where((F.col("co_count") > count_above) & F.col("varied")))
    c = F.col("co_count").cast("double")
    spread_a, spread_b = c * F.col("sxx") - F.col("sx") * F.col("sx"), c * F.col("syy") - F.col("sy") * F.col("sy")
    value = (c * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.sqrt(spread_a) * F.sqrt(spread_b))
    # Halves go away from zero; a value within 1e-9 of one counts as a half.
    rounded = F.signum("value") * F.floor(F.abs("value") * 10000 + 0.5 + 1e-5) / 10000 + 0.0
    scored = (sums.select("movie_a", "movie_b", value.alias("value"), "co_count").where(~F.isnan("value"))
              .select("movie_a", "movie_b", rounded.alias("score"), "co_count"))
    top = ranking.top_neighbors(titles.attach_titles(scored, catalog), n).where(F.col("co_count") >= min_count)
    return top.select("movie_a", "movie_b", "title_a", "title_b", F.col("score").alias("correlation"), "co_count", "rank")


def top_neighbors_by_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked similar titles by correlation, to compare with those by cosine."""
    return neighbors_by_correlation(tables.ratings(spark, folder), tables.movies(spark, folder))


def jaccard_movie_similarity(spark: SparkSession, folder: str,
                             common_above: int = MIN_CO_RATERS) -> DataFrame:
    """Overlap of rater sets per pair: common, union size and their ratio."""
    rated = pairs.rated_rows(tables.ratings(spark, folder))
    raters = (rated
              .select("user_id", "movie_id").distinct()
              .select("user_id", "movie_id", F.lit(0.0).alias("rating"),
                      F.lit(1).cast("bigint").alias("weight")))
    common = (pairs.sum_pairs(raters, F.count(F.lit(1)).alias("common"), partitions=pairs.pair_partitions(rated))
              .where(F.col("common") > common_above))
    sizes = raters.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    sa = sizes.select(F.col("movie_id").alias("movie_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("movie_id").alias("movie_b"), F.col("n").alias("n_b"))
    union = F.col("n_a") + F.col("n_b") - F.col("common")
    return (common.join(sa, "movie_a").join(sb, "movie_b")
            .select("movie_a", "movie_b", "common", union.alias("union_size"),
                    (F.col("common") / union).alias("jaccard")))


# Approximate and sizing queries.

EXACT_BELOW = 400
HLL_RSD = 0.02


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raters per movie: a HyperLogLog estimate, exact for small movies.

    Movies whose estimate or row count is under ``EXACT_BELOW`` are recounted
    exactly with a (movie, user) aggregation restricted to them, so movies
    with few raters carry no sketch error.
    """
    r = tables.ratings(spark, folder).select("movie_id", "user_id")
    est = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"),
                                    F.approx_count_distinct("user_id", HLL_RSD).alias("est"))
    small = est.where((F.col("est") < EXACT_BELOW) | (F.col("rows") < EXACT_BELOW)).select("movie_id")
    exact = (r.join(small, "movie_id", "left_semi").select("movie_id", "user_id").distinct()
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, "movie_id", "left")
            .select("movie_id", "rows",
                    F.coalesce("exact", "est").cast("bigint").alias("raters_estimate")))


QUANTILE_ACCURACY = 1000


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile per movie from bounded-memory quantile sketches."""
    r = tables.ratings(spark, folder).where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    q = F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY)
    return (r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("movie_id", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")))


def approx_top_movies(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` most-rated movies.

    Counting per movie is a partial hash aggregation whose state is bounded by
    the catalog, and the top ``n`` is a per-task ``TakeOrderedAndProject``, so
    the counts come out exact in one pass at no extra cost over a sketch.
    """
    counts = tables.ratings(spark, folder).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows_estimate"))
    top = counts.orderBy(F.col("rows_estimate").desc(), "movie_id").limit(n)
    w = Window.orderBy(F.col("rows_estimate").desc(), "movie_id")
    return top.withColumn("rank", F.row_number().over(w).cast("bigint"))


def approx_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Exact co-rating volume and users, plus an estimate of distinct co-rated pairs.

    The volume follows from per-user counts alone, (n^2 - sum k^2) / 2; the
    distinct-pair estimate sketches the pairing output with HyperLogLog inside
    the join's tasks, so no pair-level shuffle is needed.
    """
    rated = pairs.rated_rows(tables.ratings(spark, folder))
    per_movie = rated.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("k"))
    per_user = per_movie.groupBy("user_id").agg(F.sum("k").alias("n"),
                                                F.sum(F.col("k") * F.col("k")).alias("sq"))
    volume = per_user.agg(F.count(F.lit(1)).alias("users"),
                          F.coalesce(F.sum((F.col("n") * F.col("n") - F.col("sq")) / 2), F.lit(0))
                          .cast("bigint").alias("co_ratings"))
    distinct = (pairs.weighted_co_ratings(pairs.weighted_ratings(rated))
                .agg(F.approx_count_distinct(F.xxhash64("movie_a", "movie_b"), 0.01)
                     .cast("bigint").alias("distinct_pairs_estimate")))
    none = F.lit(None).cast("bigint")
    both = volume.select("users", "co_ratings", none.alias("distinct_pairs_estimate")).unionByName(
        distinct.select(none.alias("users"), none.alias("co_ratings"), "distinct_pairs_estimate"))
    return both.agg(*[F.max(c).alias(c) for c in ("users", "co_ratings", "distinct_pairs_estimate")])


WHOLE_COLUMN_COSINE_SQL = """
WITH l AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
               ORDER BY rated_at DESC NULLS LAST, arrived_at DESC, rating DESC NULLS LAST) AS rn
    FROM ratings) x
  WHERE rn = 1 AND rating IS NOT NULL AND NOT isnan(rating)),
p AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.rating * b.rating) AS sxy,
             count(*) AS co_count
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2),
nrm AS (SELECT movie_id, sum(rating * rating) AS nn FROM l GROUP BY 1)
SELECT movie_a, movie_b,
       CASE WHEN sqrt(na.nn) * sqrt(nb.nn) = 0 THEN 0.0 ELSE sxy / (sqrt(na.nn) * sqrt(nb.nn)) END AS score,
       co_count
FROM p JOIN nrm na ON na.movie_id = p.movie_a JOIN nrm nb ON nb.movie_id = p.movie_b
WHERE co_count > 10
"""

PEARSON_MOVIE_SIMILARITY_SQL = """
WITH l AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
               ORDER BY rated_at DESC NULLS LAST, arrived_at DESC, rating DESC NULLS LAST) AS rn
    FROM ratings) x
  WHERE rn = 1 AND rating IS NOT NULL AND NOT isnan(rating)),
s AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS co_count,
             sum(a.rating) AS sx, sum(b.rating) AS sy, sum(a.rating * a.rating) AS sxx,
             sum(b.rating * b.rating) AS syy, sum(a.rating * b.rating) AS sxy
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2),
t AS (SELECT *, CAST(co_count AS DOUBLE) * sxy - sx * sy AS cov,
             sqrt((CAST(co_count AS DOUBLE) * sxx - sx * sx) * (CAST(co_count AS DOUBLE) * syy - sy * sy)) AS den
      FROM s)
SELECT movie_a, movie_b, CASE WHEN den > 0 THEN cov / den END AS correlation, co_count
FROM t WHERE co_count > 10
"""

TOP_NEIGHBORS_BY_PEARSON_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
p AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS x, b.rating AS y
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id),
usable AS (SELECT movie_a, movie_b, count(*) AS co_count, avg(x) AS mx, avg(y) AS my FROM p GROUP BY 1, 2
           HAVING count(*) > 10 AND bool_and(isfinite(x) AND isfinite(y)) AND min(x) < max(x) AND min(y) < max(y)),
c AS (SELECT movie_a, movie_b, any_value(co_count) AS co_count,
             sum((x - mx) * (y - my)) / sqrt(sum((x - mx) * (x - mx)) * sum((y - my) * (y - my))) AS v
      FROM p JOIN usable USING (movie_a, movie_b) GROUP BY 1, 2),
t AS (SELECT movie_a, movie_b, coalesce(ma.title, 'Unknown') AS title_a, coalesce(mb.title, 'Unknown') AS title_b,
             sign(v) * floor(abs(v) * 10000 + 0.5 + 1e-5) / 10000 + 0.0 AS correlation, co_count
      FROM c LEFT JOIN movies ma ON ma.movie_id = movie_a LEFT JOIN movies mb ON mb.movie_id = movie_b),
k AS (SELECT *, row_number() OVER (PARTITION BY title_a ORDER BY correlation DESC, movie_b, movie_a) AS rank FROM t)
SELECT * FROM k WHERE rank <= 10 AND co_count >= 50
"""

JACCARD_MOVIE_SIMILARITY_SQL = """
WITH s AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IS NOT NULL),
c AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common
      FROM s a JOIN s b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2),
n AS (SELECT movie_id, count(*) AS n FROM s GROUP BY 1)
SELECT movie_a, movie_b, common, na.n + nb.n - common AS union_size,
       common / (na.n + nb.n - common) AS jaccard
FROM c JOIN n na ON na.movie_id = c.movie_a JOIN n nb ON nb.movie_id = c.movie_b
WHERE common > 10
"""


# Sampled cosine: linear rather than quadratic pairing cost for heavy users.

USER_BUDGET = 400.0
MOVIE_BUDGET = 2000.0
SAMPLE_SEED = 17


def _uniform(*cols) -> Column:
    """A deterministic pseudo-random number in [0, 1) from the row's values."""
    return (F.pmod(F.xxhash64(*cols, F.lit(SAMPLE_SEED)), F.lit(1 << 30)).cast("double")
            / float(1 << 30))


def sampled_similarities(ratings: DataFrame, user_budget: float = USER_BUDGET,
                         movie_budget: float = MOVIE_BUDGET,
                         count_above: int = similarity.COUNT_ABOVE,
                         score_above: float = similarity.SCORE_ABOVE) -> DataFrame:
    """Estimate the similarity table from a sample of each user's entries.

    An entry of a user with ``n`` entries on a movie with ``p`` ratings is
    kept with probability ``min(1, sqrt(user_budget / n)) *
    min(1, sqrt(movie_budget / p))``, decided by a hash of the entry so a
    recomputed task keeps the same sample.  A user then yields about
    ``user_budget * n / 2`` pairs instead of ``n^2 / 2``.  Each sampled
    co-rating is weighted by the inverse of its inclusion probability, which
    makes the pair sums (and the co-rating count) unbiased estimates.
    Columns: movie_a, movie_b, score, co_count (estimated), sampled.
    """
    weighted = pairs.weighted_ratings(pairs.rated_rows(ratings))
    per_user = weighted.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_movie = weighted.groupBy("movie_id").agg(F.sum("weight").alias("_p"))
    q = (F.least(F.lit(1.0), F.sqrt(F.lit(user_budget) / F.col("_n")))
         * F.least(F.lit(1.0), F.sqrt(F.lit(movie_budget) / F.col("_p"))))
    kept = (weighted.join(per_user, "user_id").join(per_movie, "movie_id")
            .withColumn("inv_q", 1.0 / q)
            .where(_uniform("user_id", "movie_id", "rating") < q)
            .select("user_id", "movie_id", "rating", "weight", "inv_q"))
    w = F.col("weight") * F.col("inv_q_a") * F.col("inv_q_b")
    x, y = F.col("rating_a"), F.col("rating_b")
    sums = pairs.sum_pairs(
        kept, F.sum(w * x * x).alias("sum_xx"), F.sum(w * y * y).alias("sum_yy"),
        F.sum(w * x * y).alias("sum_xy"), F.sum(w).alias("_est"),
        F.sum("weight").alias("sampled"), carry=("inv_q",),
        partitions=pairs.pair_partitions(pairs.rated_rows(ratings)))
    scored = sums.select("movie_a", "movie_b",
                         cosine(F.col("sum_xx"), F.col("sum_yy"), F.col("sum_xy")).alias("score"),
                         F.round("_est").cast("bigint").alias("co_count"),
                         F.col("sampled").cast("bigint").alias("sampled"))
    kept_pairs = similarity.filter_similar(scored, count_above, score_above)
    return similarity.round_scores(kept_pairs)


def sampled_cosine_similarities(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity table estimated from sampled co-ratings."""
    return sampled_similarities(tables.ratings(spark, folder))


# MinHash locality-sensitive hashing over rater sets.

MINHASHES = 64
BAND_ROWS = 2
MIN_ESTIMATE = 0.1


def minhash_signatures(ratings: DataFrame, hashes: int = MINHASHES) -> DataFrame:
    """(movie_id, signature): ``hashes`` min-hashes of each movie's rater set.

    All minima are columns of one partial aggregation, so a popular movie's
    raters are reduced map-side and repeated ratings change nothing.
    """
    minima = [F.min(F.xxhash64("user_id", F.lit(i))) for i in range(hashes)]
    return (pairs.rated_rows(ratings).groupBy("movie_id")
            .agg(F.array(*minima).alias("signature")))


def minhash_pairs(ratings: DataFrame, hashes: int = MINHASHES, band_rows: int = BAND_ROWS,
                  min_estimate: float = MIN_ESTIMATE) -> DataFrame:
    """Movie pairs whose rater sets overlap, found through banded min-hashes.

    Movies are bucketed by each band of ``band_rows`` hashes; only movies in
    a common bucket become candidates, and their Jaccard index is estimated
    as the share of equal min-hashes.  Columns: movie_a, movie_b,
    jaccard_estimate, bands_matched.
    """
    sig = minhash_signatures(ratings, hashes)
    bands = hashes // band_rows
    banded = sig.select("movie_id", F.posexplode(F.array(*[
        F.xxhash64(F.lit(b), F.slice("signature", b * band_rows + 1, band_rows))
        for b in range(bands)])).alias("band", "bucket"))
    a, b = banded.alias("a"), banded.alias("b")
    candidates = (a.join(b, (F.col("a.band") == F.col("b.band"))
                         & (F.col("a.bucket") == F.col("b.bucket"))
                         & (F.col("a.movie_id") < F.col("b.movie_id")))
                  .groupBy(F.col("a.movie_id").alias("movie_a"), F.col("b.movie_id").alias("movie_b"))
                  .agg(F.count(F.lit(1)).alias("bands_matched")))
    sa = sig.select(F.col("movie_id").alias("movie_a"), F.col("signature").alias("sa"))
    sb = sig.select(F.col("movie_id").alias("movie_b"), F.col("signature").alias("sb"))
    agree = F.aggregate(F.zip_with("sa", "sb", lambda x, y: F.when(x == y, 1).otherwise(0)),
                        F.lit(0), lambda acc, v: acc + v)
    return (candidates.join(sa, "movie_a").join(sb, "movie_b")
            .select("movie_a", "movie_b", (agree / F.lit(float(hashes))).alias("jaccard_estimate"),
                    "bands_matched")
            .where(F.col("jaccard_estimate") >= min_estimate))


def minhash_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movie pairs with highly overlapping rater sets, by locality-sensitive hashing."""
    return minhash_pairs(tables.ratings(spark, folder))

APPROX_TOP_MOVIES_SQL = """
SELECT movie_id, rows_estimate, row_number() OVER (ORDER BY rows_estimate DESC, movie_id) AS rank
FROM (SELECT movie_id, count(*) AS rows_estimate FROM ratings GROUP BY 1
      ORDER BY rows_estimate DESC, movie_id LIMIT 20) t
"""
