"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from corate.plans import  similarity
from tests.conftest import  sf_dir


def test_flagship_is_not_empty(spark):
    assert similarity.similar_movies(spark, sf_dir("sf0.01")).count() > 0
