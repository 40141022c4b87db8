"""Streaming jobs over made-up arrival folders, against their batch equivalents.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from corate.operators import histories, pairs
from corate.sources import published, rating_lines, stages
from corate.streaming import jobs
from corate.streaming.state import KeyedState, arrivals
from tests.conftest import assert_same_rows

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, arrived_at timestamp"


def _batches(spark, folder, rows, per_file):
    t0 = dt.datetime(2024, 1, 1)
    full = [(u, m, r, t0 + dt.timedelta(hours=i), t0 + dt.timedelta(hours=i, minutes=5))
            for i, (u, m, r) in enumerate(rows)]
    for n, start in enumerate(range(0, len(full), per_file)):
        spark.createDataFrame(full[start:start + per_file], RATINGS).coalesce(1).write.parquet(
            f"{folder}/slice-{n:04d}")
    return spark.createDataFrame(full, RATINGS), f"{folder}/slice-*/*.parquet"


def _rows():
    rows = []
    for u in range(12):
        for m in range(6):
            if (u + m) % 4:
                rows.append((u, m, float(1 + (u * m) % 5)))
    rows += [(3, 1, 2.0), (3, 1, 2.0), (5, 2, float("nan")), (7, 4, None)]
    return rows


def _same(a, b):
    key = sorted(map(tuple, a)), sorted(map(tuple, b))
    assert len(key[0]) == len(key[1])
    for x, y in zip(*key):
        for u, v in zip(x, y):
            assert (isinstance(u, float) and math.isnan(u) and math.isnan(v)) or u == v


def test_streamed_pair_sums_equal_batch(spark):
    work = tempfile.mkdtemp(prefix="corate-stream-")
    whole, source = _batches(spark, f"{work}/in", _rows(), 17)
    got = jobs.start_pair_stats(arrivals(spark, source, whole.schema, 1), f"{work}/state")
    _same(got.collect(), pairs.pair_stats(whole).collect())


def test_streamed_histories_equal_batch(spark):
    work = tempfile.mkdtemp(prefix="corate-stream-")
    whole, source = _batches(spark, f"{work}/in", _rows(), 23)
    got = jobs.start_histories(arrivals(spark, source, whole.schema, 1), f"{work}/state")
    want = histories.user_histories(whole)
    def norm(rs):
        return sorted((r.user_id, str(r.history), r.n_entries) for r in rs)
    assert norm(got.collect()) == norm(want.collect())


def test_dedup_keeps_each_event_once(spark):
    work = tempfile.mkdtemp(prefix="corate-stream-")
    whole, source = _batches(spark, f"{work}/in", _rows(), 10)
    replay = whole.limit(5)
    replay.coalesce(1).write.parquet(f"{work}/in/slice-9999")
    got = jobs.start_dedup(arrivals(spark, source, whole.schema, 1), f"{work}/out")
    assert got.count() == whole.distinct().count()


def test_dedup_keeps_events_that_arrive_out_of_order(spark):
    # made-up events: the second slice is years older than the first, the third repeats both
    work = tempfile.mkdtemp(prefix="corate-stream-")
    new, old = dt.datetime(2026, 1, 1), dt.datetime(2020, 1, 1)
    slices = [[(1, 1, 4.0, new, new)], [(1, 2, 3.0, old, old), (1, 3, None, None, None)],
              [(1, 1, 4.0, new, new), (1, 2, 3.0, old, old), (1, 3, None, None, None)]]
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, jobs.EVENTS).coalesce(1).write.parquet(f"{work}/in/slice-{i}")
    stream = arrivals(spark, f"{work}/in/slice-*/*.parquet", spark.createDataFrame([], jobs.EVENTS).schema, 1)
    assert_same_rows(jobs.start_dedup(stream, f"{work}/out"), slices[2])


def test_replayed_lines_are_in_the_table_once(spark):
    """The lines are made up; the second batch is replayed as after a stop between its two tables."""
    work = tempfile.mkdtemp(prefix="corate-stream-")
    lines = [("a.dat", i, text) for i, text in enumerate(["1::2::3.5::100", "x::2::3", "1::3", "4::5::1::9", "", "6::7::2"])]
    schema = "file_name string, line_no bigint, line string"
    for n in range(3):
        spark.createDataFrame(lines[2 * n:2 * n + 2], schema).coalesce(1).write.parquet(f"{work}/in/slice-{n}")
    stream = arrivals(spark, f"{work}/in/slice-*/*.parquet", spark.createDataFrame([], schema).schema, 1)
    jobs.start_rating_line_ingest(stream, f"{work}/out", "replayed")
    again, _ = rating_lines.accepted_and_rejected(spark.createDataFrame(lines[2:4], schema))
    published.replace_partition(again, "replayed_ratings", f"{work}/out/ratings", "batch", 1)

    def found():
        return (sorted(r.line_no for r in spark.table("replayed_ratings").collect()),
                sorted(r.line_no for r in spark.sql("SELECT * FROM replayed_quarantine").collect()))

    assert found() == ([0, 3, 5], [1, 2, 4])
    # A catalog that has forgotten the tables learns about them from the stored files.
    for name in ("replayed_ratings", "replayed_quarantine"):
        spark.sql(f"DROP TABLE {name}")
    jobs.start_rating_line_ingest(stream, f"{work}/out", "replayed")
    assert found() == ([0, 3, 5], [1, 2, 4])


@pytest.mark.parametrize("buckets", [1, 3])
def test_keyed_state_adds_up_and_rewrites_one_bucket(spark, buckets):
    """Batches of made-up counts; the third is stopped between its two writes and then run again."""
    root = tempfile.mkdtemp(prefix="corate-state-")
    state = KeyedState(root, "k bigint, n bigint", ("k",), lambda d: d.groupBy("k").agg(F.sum("n").alias("n")), buckets)
    want = {}
    for batch in (0, 1, 2, 5, 6, 7, 8, 9):
        rows = [(k, batch + k) for k in range(batch, batch + 12)]
        if batch == 2:
            before = {r.k: r.n for r in state.read(spark).collect()}
            wrong = spark.createDataFrame([(1, 999, 2, 0)], "k bigint, n bigint, batch bigint, bucket int")
            stages.write_attempt(wrong, f"{root}/added/v={2:012d}", ("bucket",))
            assert {r.k: r.n for r in state.read(spark).collect()} == before
        state.add(spark.createDataFrame(rows, "k bigint, n bigint"), batch)
        for k, n in rows:
            want[k] = want.get(k, 0) + n
        assert {r.k: r.n for r in state.read(spark).collect()} == want
    for version in glob.glob(f"{root}/full/*"):
        assert len({os.path.basename(p) for p in glob.glob(f"{version}/*/bucket=*")}) == 1
    state.add(spark.createDataFrame(rows, "k bigint, n bigint"), 9)
    assert {r.k: r.n for r in state.read(spark).collect()} == want


def test_a_large_bucket_is_written_by_several_tasks(spark):
    root = tempfile.mkdtemp(prefix="corate-state-")
    state = KeyedState(root, "k bigint, n bigint", ("k",), lambda d: d.groupBy("k").agg(F.sum("n").alias("n")), 2)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        state.add(spark.range(0, 200_000, 1, 8).select(F.col("id").alias("k"), F.lit(1).cast("bigint").alias("n")), 0)
    finally:
        spark.conf.set(size, before)
    for bucket in (0, 1):
        assert len(glob.glob(f"{root}/added/*/*/bucket={bucket}/*.parquet")) > 1
    assert state.read(spark).agg(F.count("k"), F.sum("n")).first() == (200_000, 200_000)
