"""The three-step similarity job over raw delimited dumps.

1. **Histories**: parse rating lines and store one rating history per user.
2. **Scores**: reread the histories, pair and score movies, store the
   thresholded similarity table.
3. **Titles**: reread the similarity table, attach catalog titles, keep the ten
   best pairs per anchor title, confidence-filter, and write tab-separated text
   clustered by anchor title.

Each step stores its output under one job folder, so a later step (or a rerun
of ranking with other parameters) never recomputes an earlier one.  A step is
complete only once its write has committed (``_SUCCESS``); ``resume=True``
skips complete steps and replaces partial ones, so a stopped run finishes with
exactly the rows of an uninterrupted one.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from corate.operators import histories as hist
from corate.operators import pairs, ranking, similarity
from corate.plans.ingest import (
    READ_CATALOG_COLON_SQL, READ_CATALOG_PIPE_SQL, READ_RATINGS_COLON_SQL, READ_RATINGS_TAB_SQL)
from corate.plans.similarity import (
    MOVIE_SIMILARITIES_SQL, NEIGHBOR_COLUMNS, SIMILAR_MOVIES_SQL, SIMILARITY_COLUMNS,
    rank_similarities)
from corate.session import fresh_work_dir
from corate.sources import catalog_lines, neighbor_text, rating_lines, stages, tables, text_files

CATALOG_LAYOUT_FOR = {rating_lines.COLON_LAYOUT: "colon", rating_lines.TAB_LAYOUT: "pipe"}


@dataclass(frozen=True)
class JobFolders:
    """Where one run of the job keeps its stages and its text output."""

    root: str

    @property
    def histories(self) -> str:
        return f"{self.root}/histories"

    @property
    def similarities(self) -> str:
        return f"{self.root}/similarities"

    @property
    def neighbors(self) -> str:
        return f"{self.root}/neighbors"


def group_user_histories(lines: DataFrame, layout: str = rating_lines.COLON_LAYOUT,
                         on_bad_id: str = "drop") -> DataFrame:
    """Step 1: (user_id, history) from the raw rating lines of one layout."""
    parsed = rating_lines.read_ratings(lines, layout, on_bad_id)
    return hist.histories_from_weighted(pairs.weighted_ratings(parsed)).select("user_id", "history")


def score_histories(histories: DataFrame, count_above: int = similarity.COUNT_ABOVE,
                    score_above: float = similarity.SCORE_ABOVE) -> DataFrame:
    """Step 2: the thresholded, rounded similarity table from stored histories."""
    weighted = pairs.weighted_ratings(hist.history_entries(histories))
    scored = similarity.cosine_scores(pairs.pair_stats_from_weighted(weighted))
    kept = similarity.filter_similar(scored, count_above, score_above)
    return similarity.round_scores(kept).select(*SIMILARITY_COLUMNS)


def rank_titles(similarities: DataFrame, catalog: DataFrame, n: int = ranking.TOP_N,
                min_count: int = ranking.MIN_COUNT, min_score: float = ranking.MIN_SCORE) -> DataFrame:
    """Step 3: titled, cut to ``n`` per anchor title, then confidence-filtered."""
    return rank_similarities(similarities, catalog, n, min_count, min_score)


def _run_step(spark: SparkSession, path: str, build, resume: bool) -> None:
    if resume and stages.latest_attempt(spark, path) is not None:
        return
    stages.write_attempt(build(), path)


def run_similarity_job(spark: SparkSession, lines: DataFrame, catalog_dump: DataFrame,
                       root: str, layout: str = rating_lines.COLON_LAYOUT,
                       resume: bool = False, on_bad_id: str = "drop",
                       last_step: int = 3) -> DataFrame:
    """Run (or resume) the job under ``root`` and return the final neighbor rows.

    Each step is stored as a write-once attempt; a step counts as done only
    when an attempt committed, and later steps read the newest committed one.
    Without ``resume`` a folder whose text output is already complete is
    refused.  ``last_step`` stops after step 1 or 2 (used by the single-step
    jobs); the return value is then that step's stored table.
    """
    folders = JobFolders(root)
    if not resume and stages.latest_attempt(spark, folders.neighbors) is not None:
        raise FileExistsError(f"{folders.neighbors} holds a finished result")

    _run_step(spark, folders.histories,
              lambda: group_user_histories(lines, layout, on_bad_id), resume)
    if last_step == 1:
        return stages.read_attempt(spark, folders.histories)

    _run_step(spark, folders.similarities,
              lambda: score_histories(stages.read_attempt(spark, folders.histories)), resume)
    similarities = stages.read_attempt(spark, folders.similarities)
    if last_step == 2:
        return similarities

    catalog = catalog_lines.read_catalog(catalog_dump, CATALOG_LAYOUT_FOR[layout])
    neighbors = rank_titles(similarities, catalog)
    if not (resume and stages.latest_attempt(spark, folders.neighbors) is not None):
        attempt = (f"{folders.neighbors}/{stages.ATTEMPT_PREFIX}"
                   f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}")
        neighbor_text.write_neighbors(neighbors, attempt)
    return neighbors.select(*NEIGHBOR_COLUMNS)


def neighbor_text_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the job's committed text output, or None."""
    return stages.latest_attempt(spark, JobFolders(root).neighbors)


def similarity_job_on_files(spark: SparkSession, ratings_path: str, catalog_path: str, output: str,
                            layout: str = rating_lines.COLON_LAYOUT, resume: bool = False,
                            on_bad_id: str = "drop") -> DataFrame:
    """Run the whole job on text files and return the lines it wrote to ``output``.

    Steps are stored beside the output, in ``<output>-steps``; the text moves to
    ``output`` once it is complete, so that folder holds a finished result or
    does not exist.  A finished one is refused, or returned as it is with
    ``resume``, which also reuses the finished steps of a stopped run.  Resume
    with the same input files.
    """
    output = output.rstrip("/")
    if resume and stages.is_complete(spark, output):
        return neighbor_text.read_lines(spark, output)
    if stages.path_exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    steps = f"{output}-steps"
    run_similarity_job(spark, text_files.read_rating_lines(spark, ratings_path, layout),
                       text_files.read_catalog_lines(spark, catalog_path, CATALOG_LAYOUT_FOR[layout]),
                       steps, layout, resume, on_bad_id)
    stages.publish(spark, neighbor_text_folder(spark, steps), output)
    return neighbor_text.read_lines(spark, output)


# Query functions over a data folder; each run gets a fresh job folder.

def movie_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job on the colon layout (``*.dat`` ratings, ``movies.dat`` catalog)."""
    return run_similarity_job(spark, tables.rating_lines(spark, folder),
                              tables.movie_lines(spark, folder),
                              fresh_work_dir(spark, "similarity-job"))


def movie_similarity_job_tab_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job on the tab layout (``*.data`` ratings, ``u.item`` catalog)."""
    return run_similarity_job(spark, tables.rating_lines(spark, folder),
                              tables.movie_lines(spark, folder),
                              fresh_work_dir(spark, "similarity-job-tab"),
                              layout=rating_lines.TAB_LAYOUT)


def group_user_histories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Step 1 alone: the stored per-user histories, read back."""
    return run_similarity_job(spark, tables.rating_lines(spark, folder), None,
                              fresh_work_dir(spark, "histories-job"), last_step=1)


def score_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Steps 1 and 2: the similarity table scored from stored histories, read back."""
    return run_similarity_job(spark, tables.rating_lines(spark, folder), None,
                              fresh_work_dir(spark, "score-job"), last_step=2)


def rank_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Step 3 over stored similarities (steps 1 and 2 are stored first)."""
    root = fresh_work_dir(spark, "rank-job")
    lines = tables.rating_lines(spark, folder)
    run_similarity_job(spark, lines, None, root, last_step=2)
    return run_similarity_job(spark, lines, tables.movie_lines(spark, folder), root, resume=True)


def resume_similarity_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Resume the job in ``root`` (a fresh folder when not given) and finish it."""
    return run_similarity_job(spark, tables.rating_lines(spark, folder),
                              tables.movie_lines(spark, folder),
                              root or fresh_work_dir(spark, "resume-job"), resume=True)


# Reference SQL (DuckDB dialect): the table queries over the parsed dumps.


def _over(ratings_sql: str, movies_sql: str | None, body: str) -> str:
    ctes = [f"ratings AS ({ratings_sql})"]
    if movies_sql:
        ctes.append(f"movies AS ({movies_sql})")
    return "WITH " + ", ".join(ctes) + "\n" + body


MOVIE_SIMILARITY_JOB_SQL = _over(READ_RATINGS_COLON_SQL, READ_CATALOG_COLON_SQL, SIMILAR_MOVIES_SQL)
MOVIE_SIMILARITY_JOB_TAB_LAYOUT_SQL = _over(READ_RATINGS_TAB_SQL, READ_CATALOG_PIPE_SQL, SIMILAR_MOVIES_SQL)
RANK_TITLES_JOB_SQL = MOVIE_SIMILARITY_JOB_SQL
SCORE_PAIRS_JOB_SQL = _over(READ_RATINGS_COLON_SQL, None, MOVIE_SIMILARITIES_SQL)
GROUP_USER_HISTORIES_JOB_SQL = _over(READ_RATINGS_COLON_SQL, None, """
SELECT user_id, list({'movie_id': movie_id, 'rating': rating} ORDER BY movie_id, rating) AS history
FROM ratings GROUP BY user_id
""")
