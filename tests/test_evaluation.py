"""Properties of the correlation ranking, and list evaluation on a few made-up ratings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from corate.plans import variants
from corate.sources import tables
from tests.conftest import normalized, sf_dir


def test_a_constant_added_to_all_ratings_changes_no_correlation(spark):
    ratings, catalog = tables.ratings(spark, sf_dir("sf0.01")), tables.movies(spark, sf_dir("sf0.01"))
    plain = normalized(variants.neighbors_by_correlation(ratings, catalog).collect())
    moved = ratings.withColumn("rating", F.col("rating") + 1_000_000.0)
    assert len(plain) >= 20
    assert normalized(variants.neighbors_by_correlation(moved, catalog).collect()) == plain
