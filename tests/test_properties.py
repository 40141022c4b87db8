"""Property checks of the pair engine against a brute-force computation.

Rating sets are generated (made up) with repeats, NaN and null ratings; the
pair sums must not depend on heavy-user blocking, partitioning or row order.
"""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corate.operators import pairs

RATINGS = "user_id bigint, movie_id bigint, rating double"

rating_value = st.one_of(st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.0, 5.0, 10.0]),
                         st.just(float("nan")), st.none())
row = st.tuples(st.integers(0, 5), st.integers(0, 7), rating_value)


def brute_force(rows):
    by_user = defaultdict(list)
    for u, m, r in rows:
        if r is not None:
            by_user[u].append((m, r))
    sums = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for entries in by_user.values():
        for i, (ma, ra) in enumerate(entries):
            for j, (mb, rb) in enumerate(entries):
                if ma < mb:
                    s = sums[(ma, mb)]
                    s[0] += ra * ra
                    s[1] += rb * rb
                    s[2] += ra * rb
                    s[3] += 1
    return sums


def same(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=0, max_size=40), block_rows=st.sampled_from([1, 2, 3, 2048]),
       parts=st.sampled_from([1, 3]))
def test_pair_sums_match_brute_force(spark, rows, block_rows, parts):
    df = spark.createDataFrame(rows, RATINGS).repartition(parts)
    got = {(r.movie_a, r.movie_b): r for r in pairs.pair_stats(df, block_rows=block_rows).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    for k, (xx, yy, xy, n) in want.items():
        g = got[k]
        assert g.co_count == n
        assert same(g.sum_xx, xx) and same(g.sum_yy, yy) and same(g.sum_xy, xy)
    n_pairs = pairs.co_rated_pairs(spark.createDataFrame(rows, RATINGS), block_rows=block_rows).count()
    assert n_pairs == sum(v[3] for v in want.values())
