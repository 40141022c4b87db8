"""Keeping the similarity table current: snapshot diffs, incremental and daily refreshes.

The pair sums are additive, so new ratings only add the co-ratings they take
part in: pairs between a new row and an earlier row of the same user, and
pairs within the new rows.  The incremental refresh joins just the affected
users' histories with the batch and adds the resulting sums to the stored
ones; the thresholds are applied to the merged sums.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.functions.calendar import utc_date
from corate.functions.scoring import cosine, round_half_up, strictly_above
from corate.operators import histories as hist
from corate.operators import pairs, similarity
from corate.plans.similarity import MOVIE_SIMILARITIES_SQL, SIMILARITY_COLUMNS, item_similarities
from corate.session import fresh_work_dir
from corate.sources import published, stages, tables

UTC = dt.timezone.utc
SNAPSHOT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=UTC)
REFRESH_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=UTC)
SUM_COLUMNS = ["sum_xx", "sum_yy", "sum_xy", "co_count"]


def _kept(sum_xx, sum_yy, sum_xy, co_count):
    score = cosine(sum_xx, sum_yy, sum_xy)
    keep = (co_count > similarity.COUNT_ABOVE) & strictly_above(score, similarity.SCORE_ABOVE)
    return F.when(keep, round_half_up(score))


def snapshot_diff(ratings: DataFrame, cutoff: dt.datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    """Pairs added, removed, changed or unchanged between two similarity tables.

    ``before`` uses rows rated before ``cutoff``; ``after`` uses all rows.  Both
    come from one pairing pass: every co-rating adds to the ``after`` sums and,
    when both its rows are early, to the ``before`` sums.
    """
    early = F.coalesce(F.col("rated_at") < F.lit(cutoff), F.lit(False))
    weighted = (ratings.where(F.col("rating").isNotNull())
                .groupBy("user_id", "movie_id", "rating", early.alias("early"))
                .agg(F.count(F.lit(1)).alias("weight")))
    both = F.col("early_a") & F.col("early_b")
    w = F.col("weight").cast("double")
    x, y = F.col("rating_a"), F.col("rating_b")
    sums = pairs.sum_pairs(
        weighted, F.sum(w * x * x).alias("xx"), F.sum(w * y * y).alias("yy"), F.sum(w * x * y).alias("xy"),
        F.sum("weight").alias("n"),
        F.sum(F.when(both, w * x * x)).alias("bxx"), F.sum(F.when(both, w * y * y)).alias("byy"),
        F.sum(F.when(both, w * x * y)).alias("bxy"),
        F.coalesce(F.sum(F.when(both, F.col("weight"))), F.lit(0)).alias("bn"),
        carry=("early",), partitions=pairs.pair_partitions(pairs.rated_rows(ratings)))
    scored = sums.select(
        "movie_a", "movie_b",
        _kept(F.col("bxx"), F.col("byy"), F.col("bxy"), F.col("bn")).alias("score_before"),
        _kept(F.col("xx"), F.col("yy"), F.col("xy"), F.col("n")).alias("score_after"),
        F.col("bn").cast("bigint").alias("bn"), F.col("n").cast("bigint").alias("n"))
    in_before, in_after = F.col("score_before").isNotNull(), F.col("score_after").isNotNull()
    status = (F.when(~in_before, F.lit("added")).when(~in_after, F.lit("removed"))
              .when((F.col("score_before") != F.col("score_after")) | (F.col("bn") != F.col("n")),
                    F.lit("changed"))
              .otherwise(F.lit("same")))
    return (scored.where(in_before | in_after)
            .select("movie_a", "movie_b", status.alias("status"), "score_before", "score_after",
                    F.when(in_before, F.col("bn")).alias("co_count_before"),
                    F.when(in_after, F.col("n")).alias("co_count_after")))


def similarity_snapshot_diff(spark: SparkSession, folder: str,
                             cutoff: dt.datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    """Compare the similarity table of ratings before ``cutoff`` with the current one."""
    return snapshot_diff(tables.ratings(spark, folder), cutoff)


def refresh_pair_stats(stats: DataFrame, stored_histories: DataFrame,
                       batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New pair sums and histories after adding ``batch`` rows.

    Returns (merged pair stats, merged histories).
    """
    return merge_pair_sums(stats.unionByName(added_pair_sums(stored_histories, batch))), merge_histories(stored_histories, batch)


def merge_pair_sums(sums: DataFrame) -> DataFrame:
    """One row per pair out of several partial sums."""
    return sums.groupBy("movie_a", "movie_b").agg(*(F.sum(c).alias(c) for c in SUM_COLUMNS))


def added_pair_sums(stored_histories: DataFrame, batch: DataFrame) -> DataFrame:
    """What ``batch`` adds to the pair sums.

    Only users present in the batch are paired again, and only pairs with at
    least one batch row are produced (the condition sits inside the join).
    """
    new_rows = pairs.rated_rows(batch)
    batch_users = new_rows.select("user_id").distinct()
    old_rows = hist.history_entries(stored_histories.join(batch_users, "user_id", "left_semi"))
    tagged = (old_rows.withColumn("is_new", F.lit(False))
              .unionByName(new_rows.withColumn("is_new", F.lit(True)))
              .groupBy("user_id", "movie_id", "rating", "is_new")
              .agg(F.count(F.lit(1)).alias("weight")))
    return pairs.pair_stats_from_weighted(tagged, carry=("is_new",), condition=lambda a, b: a("is_new") | b("is_new"))


def changed_histories(stored_histories: DataFrame, batch: DataFrame) -> DataFrame:
    """Every batch user's history, rebuilt from old and new rows."""
    new_rows = pairs.rated_rows(batch)
    batch_users = new_rows.select("user_id").distinct()
    old_rows = hist.history_entries(stored_histories.join(batch_users, "user_id", "left_semi"))
    return hist.histories_from_weighted(pairs.weighted_ratings(old_rows.unionByName(new_rows)))


def merge_histories(stored_histories: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored histories with every batch user's history rebuilt from old and new rows."""
    batch_users = pairs.rated_rows(batch).select("user_id").distinct()
    kept_users = stored_histories.join(batch_users, "user_id", "left_anti")
    return kept_users.unionByName(changed_histories(stored_histories, batch))


def similarities_from_stats(stats: DataFrame) -> DataFrame:
    """The thresholded, rounded similarity table from stored pair sums."""
    kept = similarity.filter_similar(similarity.cosine_scores(stats))
    return similarity.round_scores(kept).select(*SIMILARITY_COLUMNS)


_VERSION = re.compile(r"version-(\d+)-[0-9a-f]{8}-(.+)")


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """(number, batch id, folder) of every version begun under ``root``, the newest first."""
    found = [(_VERSION.fullmatch(name), path) for name, path in stages.child_folders(spark, root)]
    return sorted(((int(m[1]), m[2], path) for m, path in found if m), reverse=True)


def _store_version(stats: DataFrame, histories: DataFrame, root: str, number: int, batch_id: str) -> DataFrame:
    """Store pair sums, histories and similarities as one version; gives the similarities.

    The similarities come last: a version counts only once they are complete.
    """
    spark = stats.sparkSession
    folder = f"{root}/version-{number:08d}-{uuid.uuid4().hex[:8]}-{batch_id}"
    stages.write_stage(stats, f"{folder}/pair_stats")
    stages.write_stage(histories, f"{folder}/histories")
    stages.write_stage(similarities_from_stats(stages.read_stage(spark, f"{folder}/pair_stats")),
                       f"{folder}/similarities")
    return stages.read_stage(spark, f"{folder}/similarities")


def start_state(ratings: DataFrame, root: str) -> DataFrame:
    """Store the first version under ``root`` from ``ratings``; gives its similarity table."""
    histories = hist.user_histories(ratings).select("user_id", "history", "n_entries")
    return _store_version(pairs.pair_stats(ratings), histories, root, 0, "start")


def incremental_refresh(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Apply ``batch`` to the state stored under ``root`` and return the new similarity table.

    Pair sums, histories and similarities move forward together, as one version
    named after ``batch_id`` (any text fit for a folder name, one for each
    batch).  A run that stopped left an incomplete version, which is passed
    over, so running it again starts from the state before the batch.  A batch
    that is already part of the state is not added again.
    """
    def complete(version: tuple[int, str, str]) -> bool:
        return stages.is_complete(spark, f"{version[2]}/similarities")

    versions = _versions(spark, root)
    newest = next(filter(complete, versions), None)
    if newest is None:
        raise FileNotFoundError(f"no complete state under {root}")
    number, _, folder = newest
    if any(complete(v) for v in versions if v[1] == batch_id):
        return stages.read_stage(spark, f"{folder}/similarities")
    merged = refresh_pair_stats(stages.read_stage(spark, f"{folder}/pair_stats"),
                                stages.read_stage(spark, f"{folder}/histories"), batch)
    return _store_version(*merged, root, number + 1, batch_id)


def incremental_similarity_refresh(spark: SparkSession, folder: str,
                                   cutoff: dt.datetime = REFRESH_CUTOFF,
                                   root: str | None = None) -> DataFrame:
    """Store state for rows arrived before ``cutoff``, then refresh with the rest."""
    r = tables.ratings(spark, folder)
    root = root or fresh_work_dir(spark, "incremental")
    before = F.col("arrived_at") < F.lit(cutoff)
    start_state(r.where(before), root)
    return incremental_refresh(spark, root, r.where(~before), f"from-{cutoff:%Y%m%dT%H%M%S}")


def daily_refresh(ratings: DataFrame, run_date: dt.date, path: str, table: str = "daily_similarities") -> DataFrame:
    """Recompute the similarity table from rows arrived before the end of ``run_date``.

    The rows become the partition ``run_date`` of ``table``, stored below ``path``;
    a rerun for the same date replaces that date's rows and touches no other date.
    Returns the rows of ``run_date``.
    """
    end = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(), tzinfo=UTC)
    sims = item_similarities(ratings.where(F.col("arrived_at") < F.lit(end))).select(*SIMILARITY_COLUMNS)
    return (published.replace_partition(sims, table, path, "run_date", run_date)
            .where(F.col("run_date") == F.lit(run_date)).select("run_date", *SIMILARITY_COLUMNS))


def daily_similarity_refresh(spark: SparkSession, folder: str, run_date: dt.date | None = None,
                             path: str | None = None) -> DataFrame:
    """The daily run; by default for the UTC date of the latest arrival."""
    r = tables.ratings(spark, folder)
    if run_date is None:
        run_date = r.agg(F.max(utc_date(F.col("arrived_at")))).first()[0]
    return daily_refresh(r, run_date, path or fresh_work_dir(spark, "daily"))


# Reference SQL (DuckDB dialect).


_BEFORE_SQL = MOVIE_SIMILARITIES_SQL.replace(
    "FROM ratings", "FROM (SELECT * FROM ratings WHERE rated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') ratings")

SIMILARITY_SNAPSHOT_DIFF_SQL = """
WITH b AS (""" + _BEFORE_SQL + """), a AS (""" + MOVIE_SIMILARITIES_SQL + """)
SELECT coalesce(b.movie_a, a.movie_a) AS movie_a, coalesce(b.movie_b, a.movie_b) AS movie_b,
       CASE WHEN b.movie_a IS NULL THEN 'added' WHEN a.movie_a IS NULL THEN 'removed'
            WHEN b.score <> a.score OR b.co_count <> a.co_count THEN 'changed' ELSE 'same' END AS status,
       b.score AS score_before, a.score AS score_after,
       b.co_count AS co_count_before, a.co_count AS co_count_after
FROM b FULL OUTER JOIN a ON b.movie_a = a.movie_a AND b.movie_b = a.movie_b
"""

DAILY_SIMILARITY_REFRESH_SQL = """
SELECT (SELECT max(CAST(arrived_at AT TIME ZONE 'UTC' AS DATE)) FROM ratings) AS run_date, s.*
FROM (""" + MOVIE_SIMILARITIES_SQL + """) s
"""
