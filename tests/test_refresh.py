"""Refresh jobs: equality with a full recompute, partition-scoped reruns, idempotent merges."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from corate.plans import refresh, reports, similarity
from corate.sources import stages, tables
from tests.conftest import assert_same_rows, duck_rows, sf_dir


def test_snapshot_diff_matches_sql(spark):
    folder = sf_dir("odd")
    assert_same_rows(refresh.similarity_snapshot_diff(spark, folder),
                     duck_rows(folder, refresh.SIMILARITY_SNAPSHOT_DIFF_SQL))


def test_incremental_equals_full_for_several_cutoffs(spark):
    folder = sf_dir("sf0.01")
    full = similarity.movie_similarities(spark, folder).collect()
    for cutoff in (dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc),
                   dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)):
        got = refresh.incremental_similarity_refresh(spark, folder, cutoff)
        assert_same_rows(got, full)


@pytest.mark.parametrize("writes", [0, 1, 2, 3])
def test_refresh_run_again_after_a_stop(spark, monkeypatch, writes):
    r = tables.ratings(spark, sf_dir("sf0.01"))
    full = similarity.item_similarities(r).collect()
    early = F.col("arrived_at") < F.lit(refresh.REFRESH_CUTOFF)
    root = tempfile.mkdtemp(prefix="corate-refresh-")
    refresh.start_state(r.where(early), root)
    done, write = [], stages.write_stage

    def stopping(df, path):
        if len(done) == writes:
            raise InterruptedError(path)
        write(df, path)
        done.append(path)

    monkeypatch.setattr(stages, "write_stage", stopping)
    if writes < 3:
        with pytest.raises(InterruptedError):
            refresh.incremental_refresh(spark, root, r.where(~early), "late")
    else:
        refresh.incremental_refresh(spark, root, r.where(~early), "late")
    monkeypatch.setattr(stages, "write_stage", write)
    assert_same_rows(refresh.incremental_refresh(spark, root, r.where(~early), "late"), full)


def test_daily_rerun_touches_only_its_partition(spark):
    folder = sf_dir("sf0.001")
    path = tempfile.mkdtemp(prefix="corate-daily-") + "/t"
    r = tables.ratings(spark, folder)
    d1, d2 = dt.date(2024, 6, 30), dt.date(2026, 6, 30)
    first = refresh.daily_refresh(r, d1, path, "daily_test").collect()
    once = refresh.daily_refresh(r, d2, path, "daily_test").collect()
    again = refresh.daily_refresh(r, d2, path, "daily_test").collect()
    assert_same_rows(spark.createDataFrame(again), once)
    stored = spark.table("daily_test")
    assert_same_rows(stored.where(F.col("run_date") == d1).select(*first[0].__fields__), first)
    assert {r.run_date for r in stored.select("run_date").distinct().collect()} == {d1, d2}
    assert stored.count() == len(first) + len(once)


def test_upsert_is_idempotent_and_matches_latest(spark):
    folder = sf_dir("odd")
    for cutoff in (dt.datetime(2019, 3, 1, tzinfo=dt.timezone.utc),
                   dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)):
        want = duck_rows(folder, reports.LATEST_RATING_PER_USER_MOVIE_SQL)
        path = tempfile.mkdtemp(prefix="corate-upsert-")
        assert_same_rows(reports.upsert_ratings_batch(spark, folder, cutoff, path, "upsert_test"), want)
        late = tables.ratings(spark, folder).where(F.col("arrived_at") >= F.lit(cutoff))
        assert_same_rows(reports.upsert_ratings(late, "upsert_test", path), want)
        assert_same_rows(spark.table("upsert_test"), want)
