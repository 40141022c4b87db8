"""Stored stages: reusable Parquet tables between the steps of a job.

A write is complete only when Spark's job commit has written its ``_SUCCESS``
marker.  Steps of a job are stored as write-once attempts
(``<step>/attempt-<time>-<id>``): a rerun never deletes an earlier attempt,
and readers take the newest complete one, so output of an interrupted attempt
is ignored rather than removed.  Parquet keeps every bit of a double, so a
stored similarity table reads back exactly as written.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a committed write left its success marker in ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` as a new Parquet table at ``path``; an existing folder is refused."""
    spark = df.sparkSession
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored stage back from storage."""
    return spark.read.parquet(path)


ATTEMPT_PREFIX = "attempt-"


def child_folders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, full path) of the sub-folders of ``path``; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _filesystem(spark, path)
    return [(st.getPath().getName(), st.getPath().toString())
            for st in fs.listStatus(hpath) if st.isDirectory()]


def latest_attempt(spark: SparkSession, path: str) -> str | None:
    """The newest complete attempt stored under ``path``, or None."""
    done = [(name, full) for name, full in child_folders(spark, path)
            if name.startswith(ATTEMPT_PREFIX) and is_complete(spark, full)]
    return max(done)[1] if done else None


def write_attempt(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Store ``df`` as a new attempt under ``path`` and return the attempt's folder."""
    attempt = f"{path.rstrip('/')}/{ATTEMPT_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.sparkSession.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(attempt)
    return attempt


def read_attempt(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete attempt under ``path``."""
    attempt = latest_attempt(spark, path)
    if attempt is None:
        raise FileNotFoundError(f"no complete attempt under {path}")
    return spark.read.parquet(attempt)


def publish(spark: SparkSession, stored: str, path: str) -> None:
    """Move a finished folder to ``path``, which must not exist, so that readers see all of it or nothing."""
    fs, target = _filesystem(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} exists already")
    if target.getParent() is not None:
        fs.mkdirs(target.getParent())
    if not fs.rename(_filesystem(spark, stored)[1], target):
        raise OSError(f"could not move {stored} to {path}")
