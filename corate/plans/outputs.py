"""Stored and written outputs of the similarity job, read back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corate.plans.similarity import SIMILAR_MOVIES_SQL, movie_similarities, similar_movies
from corate.session import fresh_work_dir
from corate.sources import neighbor_text, published, stages


def stage_round_trip(spark: SparkSession, folder: str, path: str | None = None,
                     table: str = "stored_similarities") -> DataFrame:
    """Store the similarity table below ``path`` as ``table`` and return it as read back from storage.

    Storing again under the same name replaces the table as a whole for all readers.
    """
    return published.replace_table(movie_similarities(spark, folder), table, path or fresh_work_dir(spark, "similarities"))


def write_neighbors_text(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the ranked neighbors as four-field text and return the lines read back."""
    path = path or fresh_work_dir(spark, "neighbors-text")
    neighbor_text.write_neighbors(similar_movies(spark, folder), path)
    return neighbor_text.read_lines(spark, path)


def cluster_neighbors_by_title(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Lay the ranked neighbors out in at most ten files by anchor title.

    Returns the stored rows with the index of the file holding each.
    """
    path = path or fresh_work_dir(spark, "neighbors-clustered")
    neighbor_text.write_clustered_table(similar_movies(spark, folder), path)
    return stages.read_stage(spark, path)


# Reference SQL (DuckDB dialect).


WRITE_NEIGHBORS_TEXT_SQL = """
SELECT replace(title_a, chr(9), ' ') || chr(9) || replace(title_b, chr(9), ' ') || chr(9)
       || printf('%.4f', score) || chr(9) || CAST(co_count AS VARCHAR) AS line
FROM (""" + SIMILAR_MOVIES_SQL + """) f
"""
