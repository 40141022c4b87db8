"""Alternative measures against reference SQL; approximate queries against exact counts."""

from __future__ import annotations

import pytest

from corate.plans import variants
from tests.conftest import assert_same_rows, duck_rows, sf_dir


@pytest.mark.parametrize("query,sql", [
    (variants.whole_column_cosine, variants.WHOLE_COLUMN_COSINE_SQL),
    (variants.pearson_movie_similarity, variants.PEARSON_MOVIE_SIMILARITY_SQL),
    (variants.jaccard_movie_similarity, variants.JACCARD_MOVIE_SIMILARITY_SQL),
], ids=["whole_column_cosine", "pearson", "jaccard"])
def test_matches_reference_sql(spark, query, sql):
    folder = sf_dir("odd")
    assert_same_rows(query(spark, folder), duck_rows(folder, sql))


def test_distinct_raters_error_law(spark):
    folder = sf_dir("sf0.1")
    got = {r.movie_id: (r.rows, r.raters_estimate) for r in
           variants.approx_distinct_raters(spark, folder).collect()}
    exact = dict((m, (n, d)) for m, n, d in duck_rows(
        folder, "SELECT movie_id, count(*), count(DISTINCT user_id) FROM ratings GROUP BY 1"))
    assert got.keys() == exact.keys()
    errs = []
    for m, (rows, d) in exact.items():
        g_rows, est = got[m]
        assert g_rows == rows
        if d < 100:
            assert est == d
        err = abs(est - d) / d
        assert err <= 0.15
        errs.append(err <= 0.05)
    assert sum(errs) >= 0.95 * len(errs)


def test_quantiles_within_rank_tolerance(spark):
    folder = sf_dir("sf0.01")
    got = {r.movie_id: r for r in variants.approx_rating_quantiles(spark, folder).collect()}
    values = {}
    for m, v in duck_rows(folder, "SELECT movie_id, rating FROM ratings "
                                  "WHERE rating IS NOT NULL AND NOT isnan(rating)"):
        values.setdefault(m, []).append(v)
    assert got.keys() == values.keys()
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, 0.01 * n)
        assert got[m].n == n
        for q, value in ((0.5, got[m].median), (0.9, got[m].p90)):
            exact_rank = next(i + 1 for i, v in enumerate(vs) if (i + 1) >= q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol


def test_top_movies_and_pair_volume(spark):
    folder = sf_dir("sf0.01")
    top = variants.approx_top_movies(spark, folder).collect()
    exact = duck_rows(folder, "SELECT movie_id, count(*) AS c FROM ratings GROUP BY 1 "
                              "ORDER BY c DESC, movie_id LIMIT 20")
    assert [(r.movie_id, r.rows_estimate, r.rank) for r in top] == \
        [(m, c, i + 1) for i, (m, c) in enumerate(exact)]
    row = variants.approx_distinct_pairs(spark, folder).first()
    (users, volume, distinct), = duck_rows(folder, """
        WITH r AS (SELECT user_id, movie_id FROM ratings WHERE rating IS NOT NULL)
        SELECT (SELECT count(DISTINCT user_id) FROM r), count(*),
               count(DISTINCT (a.movie_id, b.movie_id))
        FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id""")
    assert (row.users, row.co_ratings) == (users, volume)
    assert abs(row.distinct_pairs_estimate - distinct) <= 0.05 * distinct


def test_sampled_cosine_without_sampling_is_exact(spark):
    from corate.plans.similarity import item_similarities
    from corate.sources import tables
    r = tables.ratings(spark, sf_dir("odd"))
    full = variants.sampled_similarities(r, 1e12, 1e12).select("movie_a", "movie_b", "score", "co_count")
    assert_same_rows(full, item_similarities(r).collect())


def test_sampled_cosine_held_out_accuracy(spark):
    from corate.plans.similarity import item_similarities
    from corate.sources import tables
    r = tables.ratings(spark, sf_dir("sf0.01"))
    exact = {(x.movie_a, x.movie_b): x.score for x in item_similarities(r, 10, 0.9).collect()}
    got = {(x.movie_a, x.movie_b): x.score
           for x in variants.sampled_similarities(r, 50, 300, 10, 0.9).collect()}
    common = exact.keys() & got.keys()
    assert len(common) >= 0.8 * len(exact)
    assert sum(abs(exact[k] - got[k]) for k in common) / len(common) < 0.02


def test_minhash_finds_planted_overlap(spark):
    # made-up raters: movies 1 and 2 share 45 of 50 raters, movie 3 is unrelated
    rows = [(u, 1, 4.0) for u in range(50)] + [(u, 2, 3.0) for u in range(5, 55)]
    rows += [(u, 3, 5.0) for u in range(100, 160)] + [(u, 4, 5.0) for u in range(0, 160, 2)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    got = {(r.movie_a, r.movie_b): r.jaccard_estimate for r in variants.minhash_pairs(df).collect()}
    assert (1, 2) in got and abs(got[(1, 2)] - 45 / 55) < 0.2
    assert (1, 3) not in got and (2, 3) not in got


def test_minhash_covers_movies_with_few_raters(spark):
    # made-up raters: two movies with the same ten, one with a single other
    rows = [(u, m, 4.0) for u in range(10) for m in (1, 2)] + [(99, 3, 4.0)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    assert [tuple(r)[:3] for r in variants.minhash_pairs(df).collect()] == [(1, 2, 1.0)]


def test_minhash_estimates_track_exact_jaccard(spark):
    folder = sf_dir("sf0.01")
    exact = {(r.movie_a, r.movie_b): r.jaccard
             for r in variants.jaccard_movie_similarity(spark, folder).collect()}
    found = {(r.movie_a, r.movie_b): r.jaccard_estimate
             for r in variants.minhash_similar_movies(spark, folder).collect()}
    both = found.keys() & exact.keys()
    assert found and both
    assert sum(abs(found[k] - exact[k]) for k in both) / len(both) < 0.1
