"""Hand-built edge cases for pairing, scoring, ranking, parsing and output.

All rows are made up for the tests.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from corate.operators import pairs, ranking, similarity, titles
from corate.plans.similarity import item_similarities, rank_similarities, similar_items
from corate.sources import catalog_lines, neighbor_text, rating_lines

RATINGS = "user_id bigint, movie_id bigint, rating double"
CATALOG = "movie_id bigint, title string"


def users_rating(pairs_of_ratings, a, b, first_user=1):
    """Rows for fresh users who each rate movie ``a`` with x and movie ``b`` with y."""
    rows, u = [], first_user
    for x, y in pairs_of_ratings:
        rows += [(u, a, float(x)), (u, b, float(y))]
        u += 1
    return rows, u


def stats_of(spark, rows, **kw):
    df = spark.createDataFrame(rows, RATINGS)
    return {(r.movie_a, r.movie_b): r for r in pairs.pair_stats(df, **kw).collect()}


def test_co_rater_norms_only(spark):
    rows, u = users_rating([(5, 4), (3, 3), (4, 5)], 10, 20)
    rows.append((u, 10, 1.0))
    s = stats_of(spark, rows)[(10, 20)]
    assert (s.sum_xx, s.sum_yy, s.sum_xy, s.co_count) == (50.0, 50.0, 49.0, 3)
    scored = similarity.cosine_scores(pairs.pair_stats(spark.createDataFrame(rows, RATINGS)))
    assert round(scored.first().score, 4) == 0.98


def test_lower_id_first_no_mirror(spark):
    df = spark.createDataFrame([(1, 10, 5.0), (1, 9, 2.0)], RATINGS)
    got = [tuple(r) for r in pairs.co_rated_pairs(df).collect()]
    assert got == [(1, 9, 10, 2.0, 5.0)]


def test_repeats_multiply_and_no_self_pairs(spark):
    df = spark.createDataFrame([(1, 10, 5.0), (1, 10, 3.0), (1, 20, 4.0), (1, 20, 4.0)], RATINGS)
    got = sorted(tuple(r) for r in pairs.co_rated_pairs(df).collect())
    assert got == sorted([(1, 10, 20, 5.0, 4.0)] * 2 + [(1, 10, 20, 3.0, 4.0)] * 2)
    s = stats_of(spark, [tuple(r) for r in df.collect()])[(10, 20)]
    assert s.co_count == 4 and s.sum_xx == 2 * 25 + 2 * 9


def test_count_threshold_is_strict(spark):
    r1, u = users_rating([(5, 5)] * 10, 1, 2)
    r2, _ = users_rating([(5, 5)] * 11, 3, 4, first_user=u)
    got = item_similarities(spark.createDataFrame(r1 + r2, RATINGS)).collect()
    assert [(r.movie_a, r.movie_b) for r in got] == [(3, 4)]


def test_confidence_filter_is_inclusive(spark):
    r1, u = users_rating([(5, 5)] * 49, 1, 2)
    r2, _ = users_rating([(5, 5)] * 50, 3, 4, first_user=u)
    cat = spark.createDataFrame([(i, f"T{i}") for i in range(1, 5)], CATALOG)
    got = similar_items(spark.createDataFrame(r1 + r2, RATINGS), cat).collect()
    assert [(r.movie_a, r.movie_b) for r in got] == [(3, 4)]


def test_cut_happens_before_confidence_filter(spark):
    rows, u = [], 1
    for other in range(2, 12):
        more, u = users_rating([(5, 5)] * 11, 1, other, first_user=u)
        rows += more
    base, u = [], u
    for _ in range(20):
        more, u = users_rating([(5, 4), (3, 3), (4, 5)], 1, 12, first_user=u)
        base += more
    cat = spark.createDataFrame([(i, f"T{i}") for i in range(1, 13)], CATALOG)
    with_eleven = similar_items(spark.createDataFrame(rows + base, RATINGS), cat).collect()
    assert with_eleven == []
    without = [r for r in rows if r[1] != 11]
    users_of_11 = {r[0] for r in rows if r[1] == 11}
    without = [r for r in without if r[0] not in users_of_11]
    got = similar_items(spark.createDataFrame(without + base, RATINGS), cat).collect()
    assert [(r.movie_a, r.movie_b, r.score, r.co_count) for r in got] == [(1, 12, 0.98, 60)]


def test_rounded_ties_break_by_movie_b(spark):
    sims = spark.createDataFrame([(1, 3, 0.97004, 60), (1, 2, 0.96996, 60)],
                                 "movie_a bigint, movie_b bigint, score double, co_count bigint")
    cat = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], CATALOG)
    got = rank_similarities(similarity.round_scores(sims), cat).collect()
    assert [(r.movie_b, r.score, r.rank) for r in got] == [(2, 0.97, 1), (3, 0.97, 2)]


def test_filter_uses_raw_score(spark):
    scored = spark.createDataFrame([(1, 2, 0.95, 60), (1, 3, 0.95004, 60)],
                                   "movie_a bigint, movie_b bigint, score double, co_count bigint")
    kept = similarity.round_scores(similarity.filter_similar(scored)).collect()
    assert [(r.movie_b, r.score) for r in kept] == [(3, 0.95)]


def test_unknown_titles_share_a_group(spark):
    sims = spark.createDataFrame([(1, 3, 0.99, 60), (2, 3, 0.98, 60)],
                                 "movie_a bigint, movie_b bigint, score double, co_count bigint")
    cat = spark.createDataFrame([(3, "Known")], CATALOG)
    got = rank_similarities(sims, cat).collect()
    assert {r.title_a for r in got} == {"Unknown"} and len(got) == 2
    top1 = rank_similarities(sims, cat, n=1).collect()
    assert [(r.movie_a, r.score) for r in top1] == [(1, 0.99)]


def test_zero_denominator_and_nan(spark):
    zero, u = users_rating([(0, 5)] * 11, 1, 2)
    nan, _ = users_rating([(5, 5)] * 11 + [(float("nan"), 5)], 3, 4, first_user=u)
    scored = {(r.movie_a, r.movie_b): r.score for r in
              similarity.cosine_scores(pairs.pair_stats(spark.createDataFrame(zero + nan, RATINGS))).collect()}
    assert scored[(1, 2)] == 0.0 and math.isnan(scored[(3, 4)])
    assert item_similarities(spark.createDataFrame(zero + nan, RATINGS)).count() == 0


def test_heavy_user_blocks_give_identical_sums(spark):
    rows = [(1, m, float(1 + m % 5)) for m in range(60)] + [(1, 7, 2.0), (1, 7, 2.0)]
    rows += [(2, m, float(1 + (m * 7) % 5)) for m in range(0, 60, 3)]
    rows += [(3, m, float("nan")) for m in range(5)]
    whole = stats_of(spark, rows)
    blocked = stats_of(spark, rows, block_rows=4)
    assert whole.keys() == blocked.keys()
    for k in whole:
        a, b = whole[k], blocked[k]
        assert a.co_count == b.co_count
        for f in ("sum_xx", "sum_yy", "sum_xy"):
            x, y = getattr(a, f), getattr(b, f)
            assert (math.isnan(x) and math.isnan(y)) or x == y
    df = spark.createDataFrame(rows, RATINGS)
    n_whole = pairs.co_rated_pairs(df).count()
    assert n_whole == pairs.co_rated_pairs(df, block_rows=3).count()
    per_user = {}
    for u, m, _ in rows:
        per_user.setdefault(u, []).append(m)
    expected = sum(sum(1 for i in range(len(ms)) for j in range(len(ms)) if ms[i] < ms[j])
                   for ms in per_user.values())
    assert n_whole == expected


def test_doubling_ratings_leaves_scores(spark):
    rows, _ = users_rating([(5, 4), (3, 3), (4, 5), (2, 2)] * 4, 10, 20)
    df = spark.createDataFrame(rows, RATINGS)
    twice = df.withColumn("rating", F.col("rating") * 2)
    assert [tuple(r) for r in item_similarities(df).collect()] == \
        [tuple(r) for r in item_similarities(twice).collect()]


LINES = "file_name string, line_no bigint, line string"


def test_rating_line_rules(spark):
    # made-up dump lines covering each rejection reason
    raw = ["1::2", "1::2::", "1::2::::9", "1::2::abc", "1::2::4,5", "1::3::4.5", "",
           "UserID::MovieID::Rating::Timestamp", " 7 :: 8 :: NaN ::1546431212\r",
           "99999999999999999999::1::3"]
    lines = spark.createDataFrame([("r.dat", i + 1, t) for i, t in enumerate(raw)], LINES)
    got = sorted(tuple(r) for r in rating_lines.read_ratings(lines).collect())
    assert got[0] == (1, 3, 4.5) and got[1][:2] == (7, 8) and math.isnan(got[1][2])
    assert len(got) == 2
    verdicts = [r.verdict for r in rating_lines.classify_rating_lines(lines).orderBy("line_no").collect()]
    assert verdicts == ["short", "short", "bad_rating", "bad_rating", "bad_rating", "kept",
                        "short", "bad_id", "kept", "bad_id"]
    fields = [r.n_fields for r in rating_lines.classify_rating_lines(lines).orderBy("line_no").collect()]
    assert fields[:3] == [2, 2, 4] and fields[6] == 0


def test_bad_id_fails_in_error_mode(spark):
    lines = spark.createDataFrame([("r.dat", 1, "user::item::rating")], LINES)
    with pytest.raises(Exception):
        rating_lines.read_ratings(lines, on_bad_id="error").collect()
    assert rating_lines.read_ratings(lines, on_bad_id="drop").count() == 0


def test_catalog_latin1_last_line_wins(spark):
    raw = [b"1::Old::x", b"1::New::x", b"2::Caf\xe9::x", b"3::::x", b"4::"]
    lines = spark.createDataFrame([Row(file_name="movies.dat", line_no=i + 1, line=bytearray(t))
                                   for i, t in enumerate(raw)])
    got = dict((r.movie_id, r.title) for r in catalog_lines.read_catalog(lines).collect())
    assert got == {1: "New", 2: "Café", 3: ""}


def test_neighbor_text_layout(spark):
    rows = [Row(movie_a=1, movie_b=2, title_a='A "B", C', title_b="D\tE", score=0.98,
                co_count=60, rank=1)]
    df = spark.createDataFrame(rows)
    out = os.path.join(tempfile.mkdtemp(prefix="corate-test-"), "text")
    neighbor_text.write_neighbors(df, out)
    lines = [r.line for r in neighbor_text.read_lines(spark, out).collect()]
    assert lines == ['A "B", C\tD E\t0.9800\t60']
    with pytest.raises(Exception):
        neighbor_text.write_neighbors(df, out)


def test_attach_titles_keeps_every_row(spark):
    sims = spark.createDataFrame([(1, 2, 0.99, 60), (5, 6, 0.98, 70)],
                                 "movie_a bigint, movie_b bigint, score double, co_count bigint")
    cat = spark.createDataFrame([(1, None), (2, ""), (6, "Six")], CATALOG)
    got = sorted(tuple(r) for r in titles.attach_titles(sims, cat).collect())
    assert got == [(1, 2, 0.99, 60, "Unknown", ""), (5, 6, 0.98, 70, "Unknown", "Six")]


def test_top_neighbors_ties_do_not_extend(spark):
    rows = [(1, b, "A", "X", 0.99, 60) for b in range(2, 20)]
    df = spark.createDataFrame(rows, "movie_a bigint, movie_b bigint, title_a string, "
                                     "title_b string, score double, co_count bigint")
    got = ranking.top_neighbors(df).collect()
    assert sorted(r.movie_b for r in got) == list(range(2, 12))
