"""Physical plan checks: pruning, pushdown, no Python in the loop, no pair products."""

from __future__ import annotations

from corate.plans import similarity
from tests.conftest import sf_dir


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    df = similarity.similar_movies(spark, sf_dir("sf0.001"))
    plan = _executed(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "WindowGroupLimit" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert "IsNotNull(rating)" in plan
    assert "partial_sum" in plan


def test_pair_join_is_an_equi_join_with_shared_input(spark):
    df = similarity.movie_similarities(spark, sf_dir("sf0.001"))
    plan = _executed(df)
    joins = [line for line in plan.splitlines() if "Join [user_id" in line and "block_pair" in line]
    assert joins and all("movie_id" in line and "<" in line for line in joins)
    assert "ReusedExchange" in plan


def test_sums_of_pairs_are_not_shuffled(spark):
    plan = _executed(similarity.movie_similarities(spark, sf_dir("sf0.001")))
    assert "hashpartitioning(anchor" in plan
    assert "hashpartitioning(movie_a" not in plan


def test_lists_of_pairs_are_cut_from_plain_numbers(spark):
    """Cutting a list of entries makes an object for each of them."""
    plan = _executed(similarity.movie_similarities(spark, sf_dir("sf0.001")))
    assert "slice(movies" in plan and "slice(all_rating" in plan
    assert "slice(entries" not in plan
