"""Graph and recommender queries against brute-force results and reference SQL."""

from __future__ import annotations

import functools

import numpy as np
import pytest
from pyspark.sql import functions as F

from corate.operators import components, joins, ranking
from corate.plans import graph, similarity
from tests.conftest import assert_same_rows, duck_rows, sf_dir

SIMS = "movie_a bigint, movie_b bigint, score double, co_count bigint"


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_on_a_path_and_islands(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, 101), (102, 101), (200, 300)]
    sims = spark.createDataFrame([(a, b, 0.99, 60) for a, b in edges], SIMS)
    got = graph.connected_components(graph.undirected_edges(sims)).collect()
    want = _brute_components(edges)
    assert {r.movie_id: r.component for r in got} == {v: c for v, (c, _) in want.items()}


def test_components_with_heavy_vertices(spark):
    """A limit of five edges makes the centres of both stars heavy."""
    edges = [(1, i) for i in range(2, 30)] + [(500, i) for i in range(29, 60)] + [(70, 71), (71, 72)]
    table = spark.createDataFrame(edges, "a bigint, b bigint")
    got = components.connected_components(table, "a", "b", light_rows=5).collect()
    assert {r.vertex: r.component for r in got} == {v: c for v, (c, _) in _brute_components(edges).items()}


def test_components_of_the_folder(spark):
    folder = sf_dir("sf0.01")
    got = {r.movie_id: (r.component, r.component_size)
           for r in graph.similarity_graph_components(spark, folder).collect()}
    sims = similarity.movie_similarities(spark, folder).where("co_count >= 50").collect()
    assert got == _brute_components([(r.movie_a, r.movie_b) for r in sims])


def test_pagerank_solves_the_linear_system(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (6, 7)]
    sims = spark.createDataFrame([(a, b, 0.99, 60) for a, b in edges], SIMS)
    got = {r.movie_id: (r.degree, r.pagerank)
           for r in graph.pagerank(graph.undirected_edges(sims)).collect()}
    ids = sorted({v for e in edges for v in e})
    ix = {v: i for i, v in enumerate(ids)}
    a = np.zeros((len(ids), len(ids)))
    for x, y in edges:
        a[ix[x], ix[y]] = a[ix[y], ix[x]] = 1
    deg = a.sum(1)
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * (a / deg), np.full(len(ids), 0.15 / len(ids)))
    for v in ids:
        assert got[v][0] == deg[ix[v]]
        assert abs(got[v][1] - want[ix[v]]) < 1e-9
    assert abs(sum(p for _, p in got.values()) - 1.0) < 1e-9


def _random_links(rng, movies=900):
    """Movie 0 is linked to nearly all others, later ones to fewer and fewer; weights are 9,500 to 10,000."""
    rows = []
    for movie in range(40):
        others = np.flatnonzero(rng.random(movies) < 0.9 / (1 + movie / 4))
        others = others[others != movie]
        rows.append((movie, others, rng.integers(9500, 10001, len(others)).astype(float)))
    return rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_dealt_join_splits_the_rows_of_one_key(spark, how):
    rows = spark.createDataFrame([(7 if i % 3 else i, i) for i in range(900)] + [(None, 1)], "k bigint, who bigint")
    lookup = spark.createDataFrame([(k, j) for k in (7, 9, 12, None) for j in range(5)], "k bigint, v bigint")
    sizes = rows.groupBy("k").agg(F.count("*").alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = joins.join_dealt(rows, lookup, ["k"], sizes, "who", how, light_rows=20)
        got = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert joined.columns == ["k", "who", "v"]
    assert_same_rows(rows.join(lookup, "k", how), [(r.k, r.who, r.v) for r in got])
    assert len({r.task for r in got if r.k == 7}) >= 6


def test_mirrored_is_one_pass_of_both_directions(spark):
    sims = spark.createDataFrame([(1, 2, 0.99, 60), (1, 3, 0.98, 70)], SIMS)
    got = sorted(tuple(r) for r in ranking.mirrored(sims).collect())
    assert got == [(1, 2, 0.99, 60), (1, 3, 0.98, 70), (2, 1, 0.99, 60), (3, 1, 0.98, 70)]


def test_components_match_recursive_sql(spark):
    folder = sf_dir("odd")
    assert_same_rows(graph.similarity_graph_components(spark, folder),
                     duck_rows(folder, graph.SIMILARITY_GRAPH_COMPONENTS_SQL))
