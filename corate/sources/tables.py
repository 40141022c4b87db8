"""Typed tables of a data folder.

A data folder holds one Parquet table per name: ``ratings`` (user_id,
movie_id, rating, rated_at, arrived_at), ``movies`` (movie_id, title, genres,
release_year, updated_at) and the raw dumps ``rating_lines`` and
``movie_lines`` (file_name, line_no, line).  Readers select columns lazily, so
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "ratings"
MOVIES = "movies"
RATING_LINES = "rating_lines"
MOVIE_LINES = "movie_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATINGS)


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MOVIES)


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATING_LINES)


def movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MOVIE_LINES)
