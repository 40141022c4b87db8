"""The similarity job over made-up rating and catalog lines that yield many neighbors."""

from __future__ import annotations

import tempfile

import pytest

from corate.plans import jobs
from corate.sources import neighbor_text, stages, tables
from tests.conftest import assert_same_rows, duck_rows

MOVIES, USERS = 8, 60


@pytest.fixture(scope="module")
def folder(spark):
    """All tables of a data folder; the lines are made up: every user rates every movie much alike."""
    path = tempfile.mkdtemp(prefix="corate-lines-")
    ratings = [(u, m, 3 + (u + m * u) % 3) for u in range(1, USERS + 1) for m in range(1, MOVIES + 1)]
    lines = [("ratings.dat", i, f"{u}::{m}::{r}::1500000000") for i, (u, m, r) in enumerate(ratings, 1)]
    lines += [("u.data", i, f"{u}\t{m}\t{r}\t1500000000") for i, (u, m, r) in enumerate(ratings, 1)]
    catalog = [("movies.dat", m, f"{m}::Film {m} (1999)::Drama".encode()) for m in range(1, MOVIES)]
    flags = "|".join(["0"] * 19)
    catalog += [("u.item", m, f"{m}|Film {m} (1999)|01-Jan-1999||http://films.invalid/{m}|{flags}".encode())
                for m in range(1, MOVIES)]
    for name, rows, schema in (
            (tables.RATING_LINES, lines, "file_name string, line_no bigint, line string"),
            (tables.MOVIE_LINES, catalog, "file_name string, line_no bigint, line binary"),
            (tables.RATINGS, [], "user_id bigint"), (tables.MOVIES, [], "movie_id bigint")):
        spark.createDataFrame(rows, schema).toPandas().to_parquet(tables.table_path(path, name))
    return path


@pytest.mark.parametrize("job,sql", [
    (jobs.movie_similarity_job, jobs.MOVIE_SIMILARITY_JOB_SQL),
    (jobs.movie_similarity_job_tab_layout, jobs.MOVIE_SIMILARITY_JOB_TAB_LAYOUT_SQL),
    (jobs.rank_titles_job, jobs.RANK_TITLES_JOB_SQL)])
def test_job_matches_sql(spark, folder, job, sql):
    expected = duck_rows(folder, sql)
    assert len(expected) >= 20
    assert_same_rows(job(spark, folder), expected)


@pytest.mark.parametrize("finished,begun", [(0, True), (1, False), (1, True), (2, True), (3, False)])
def test_resume_after_a_stop(spark, folder, finished, begun):
    """Stopped after ``finished`` steps, with or without an uncommitted part of the next one."""
    root = tempfile.mkdtemp(prefix="corate-resume-") + "/job"
    lines, catalog = tables.rating_lines(spark, folder), tables.movie_lines(spark, folder)
    if finished:
        jobs.run_similarity_job(spark, lines, catalog, root, last_step=finished)
    if begun:
        step = ("histories", "similarities", "neighbors")[finished]
        spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
            f"{root}/{step}/{stages.ATTEMPT_PREFIX}9999999999999-stopped")
    expected = duck_rows(folder, jobs.MOVIE_SIMILARITY_JOB_SQL)
    assert_same_rows(jobs.resume_similarity_job(spark, folder, root), expected)
    text = neighbor_text.read_lines(spark, jobs.neighbor_text_folder(spark, root)).collect()
    assert sorted(r.line for r in text) == sorted(
        f"{title_a}\t{title_b}\t{score:.4f}\t{count}" for _, _, title_a, title_b, score, count, _ in expected)
