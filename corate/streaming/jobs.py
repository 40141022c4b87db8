"""The streaming jobs.  Each ``start_*`` runs a stream to the end of what is
available and returns the stored result, so the same call resumes after a
stop: the checkpoint under ``root`` records which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corate.functions.calendar import utc_date
from corate.operators import ranking, titles
from corate.operators.lateness import DAY_MICROS, prefix_max_before
from corate.plans.refresh import added_pair_sums, changed_histories, merge_pair_sums, similarities_from_stats
from corate.plans.similarity import NEIGHBOR_COLUMNS
from corate.sources import catalog_lines, published, rating_lines, stages
from corate.streaming.state import KeyedState, VersionedTable, read_batches, run_available

TYPED_RATINGS = ("file_name string, line_no bigint, user_id bigint, movie_id bigint, rating double, "
                 "rated_at timestamp")
QUARANTINE = "file_name string, line_no bigint, line string, reason string"
EVENTS = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, arrived_at timestamp"
EMPTY_STATS = "movie_a bigint, movie_b bigint, sum_xx double, sum_yy double, sum_xy double, co_count bigint"
EMPTY_HISTORIES = "user_id bigint, history array<struct<movie_id:bigint,rating:double>>, n_entries bigint"


def _checkpoint(root: str, name: str) -> str:
    return f"{root}/_checkpoints/{name}"


# Raw rating lines -> typed table and quarantine.

def start_rating_line_ingest(lines: DataFrame, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Parse streamed raw rating lines into the tables ``<name>_ratings`` and ``<name>_quarantine``.

    Each micro-batch is a partition of both tables, stored below ``root``.  A batch
    replayed after a restart takes the place of its first copy, so whoever reads the
    tables by name finds every line once.  Returns (typed, quarantine).
    """
    spark = lines.sparkSession
    stored = {"ratings": TYPED_RATINGS, "quarantine": QUARANTINE}

    def tables() -> list[DataFrame]:
        return [published.restore_partitions(
            spark, f"{name}_{part}", f"{root}/{part}", StructType.fromDDL(f"{schema}, batch bigint")).drop("batch")
            for part, schema in stored.items()]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for part, rows in zip(stored, rating_lines.accepted_and_rejected(batch), strict=True):
            published.replace_partition(rows, f"{name}_{part}", f"{root}/{part}", "batch", batch_id)

    tables()
    run_available(lines.writeStream.foreachBatch(write_batch)
                  .option("checkpointLocation", _checkpoint(root, "ingest")))
    return tuple(tables())


# Replayed events.

def start_dedup(ratings: DataFrame, root: str) -> DataFrame:
    """Store each distinct rating event once under ``root/events``.

    Replays are identical in every column, arrival time included, so a batch is
    compared with the stored events of its own span of arrival times.  Events
    may come in any order and however late.
    """
    spark = ratings.sparkSession
    cols = ["user_id", "movie_id", "rating", "rated_at", "arrived_at"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("arrived_at"), F.max("arrived_at")).first()
        known = read_batches(spark, f"{root}/events", EVENTS, before=batch_id).where(
            F.col("arrived_at").isNull() | F.col("arrived_at").between(F.lit(first), F.lit(last))).alias("known")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in cols]
        new = batch.select(*cols).distinct().alias("new").join(known, same, "left_anti")
        stages.write_attempt(new, f"{root}/events/batch={batch_id}")

    run_available(ratings.writeStream.foreachBatch(write_batch)
                  .option("checkpointLocation", _checkpoint(root, "dedup")))
    return read_batches(spark, f"{root}/events", EVENTS)


# Daily windows with a lateness limit.

def _max_known(*values):
    known = [v for v in values if v is not None]
    return max(known) if known else None


LATE_STATE = "last_arrival bigint, max_event bigint, max_event_before_last bigint, dropped bigint"


def start_daily_windows(ratings: DataFrame, root: str, lateness_days: int = 2) -> tuple[DataFrame, int]:
    """Daily counts and means per movie by event time, rows later than the limit dropped.

    A row is too late when its event time is more than ``lateness_days``
    earlier than the largest event time of rows that arrived strictly before
    it.  Inside a batch that maximum is a distributed prefix maximum along
    arrival order; across batches three numbers carry it (the last arrival
    instant, the largest event time so far, and the largest one of rows that
    arrived before the last instant), so the result does not depend on how
    the stream is cut into batches.  Per-(day, movie) sums and the state are
    stored as versions by batch id.  Returns (result, dropped late rows).
    """
    spark = ratings.sparkSession
    sums = VersionedTable(f"{root}/daily")
    state = VersionedTable(f"{root}/late_state")
    usable = F.col("rating").isNotNull() & ~F.isnan("rating")

    def update(batch: DataFrame, batch_id: int) -> None:
        prior = state.latest_before(spark, batch_id)
        carried = (spark.createDataFrame([(None, None, None, 0)], LATE_STATE) if prior is None
                   else state.read(spark, prior))
        last, top, below, dropped = carried.first()
        keyed = (batch.withColumn("arrival", F.unix_micros("arrived_at"))
                 .withColumn("event", F.unix_micros("rated_at")))
        inside = prefix_max_before(keyed, "arrival", "event",
                                   max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1))
        from_before = (F.when(F.lit(last).isNull(), F.lit(None).cast("bigint"))
                       .when(F.col("arrival") > F.lit(last), F.lit(top))
                       .otherwise(F.lit(below)))
        flagged = (keyed.join(inside, "arrival", "left")
                   .withColumn("limit", F.greatest("before", from_before)
                               - F.lit(lateness_days * DAY_MICROS))
                   .withColumn("too_late", F.coalesce(F.col("event") < F.col("limit"), F.lit(False))))
        stats = flagged.agg(F.max("arrival").alias("a"), F.max("event").alias("e"),
                            F.count(F.when(F.col("too_late"), 1)).alias("d")).first()
        new_last = _max_known(last, stats["a"])
        below_new = (None if new_last is None else
                     keyed.where(F.col("arrival") < F.lit(new_last)).agg(F.max("event")).first()[0])
        moved_on = last is not None and new_last is not None and new_last > last
        new_state = (new_last, _max_known(top, stats["e"]),
                     _max_known(top if moved_on else below, below_new), dropped + stats["d"])
        counts = (flagged.where(F.col("rated_at").isNotNull() & ~F.col("too_late"))
                  .groupBy(utc_date(F.col("rated_at")).alias("day"), "movie_id")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.sum(F.when(usable, F.col("rating"))).alias("total"),
                       F.count(F.when(usable, 1)).alias("rated")))
        if prior is not None:
            counts = (sums.read(spark, prior).unionByName(counts)
                      .groupBy("day", "movie_id")
                      .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"),
                           F.sum("rated").alias("rated")))
        sums.write(counts, batch_id)
        state.write(spark.createDataFrame([new_state], LATE_STATE), batch_id)

    run_available(ratings.writeStream.foreachBatch(update)
                  .option("checkpointLocation", _checkpoint(root, "daily")))
    latest = sums.latest(spark)
    dropped = state.read(spark, state.latest(spark)).first()["dropped"]
    result = sums.read(spark, latest).select(
        "day", "movie_id", F.col("rows").cast("bigint").alias("rows"),
        (F.col("total") / F.when(F.col("rated") > 0, F.col("rated"))).alias("mean_rating"))
    return result, dropped


# Most-rated movies per day.

def start_daily_top(ratings: DataFrame, catalog: DataFrame, root: str, n: int = 10) -> DataFrame:
    """Top ``n`` movies per UTC day of rating time, republished after every batch.

    Counts are kept in Spark's aggregation state (complete mode, one row per
    day and movie); each batch republishes the ranked top ``n`` per day.
    """
    spark = ratings.sparkSession
    counts = (ratings.where(F.col("rated_at").isNotNull())
              .groupBy(utc_date(F.col("rated_at")).alias("day"), "movie_id")
              .agg(F.count(F.lit(1)).alias("rows")))
    published = VersionedTable(f"{root}/top")
    names = titles.title_lookup(catalog)

    def publish(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("day").orderBy(F.col("rows").desc(), "movie_id")
        top = (batch.withColumn("rank", F.row_number().over(w).cast("bigint"))
               .where(F.col("rank") <= n)
               .join(names, "movie_id", "left")
               .select("day", "movie_id", F.coalesce("title", F.lit(titles.UNKNOWN)).alias("title"),
                       F.col("rows").cast("bigint").alias("rows"), "rank"))
        published.write(top, batch_id)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish)
                  .option("checkpointLocation", _checkpoint(root, "top")))
    return published.read(spark, published.latest(spark))


# Pair sums, histories and the published similar-title result.

def _newest(histories: DataFrame) -> DataFrame:
    """Each user's history from the last batch that changed it."""
    latest = F.max_by(F.struct("history", "n_entries"), "batch").alias("h")
    return histories.groupBy("user_id").agg(latest).select("user_id", "h.history", "h.n_entries")


def _pair_state(root: str) -> KeyedState:
    return KeyedState(f"{root}/pair_stats", EMPTY_STATS, ("movie_a", "movie_b"), merge_pair_sums)


def _history_state(root: str) -> KeyedState:
    return KeyedState(f"{root}/histories", EMPTY_HISTORIES, ("user_id",), _newest)


def start_pair_maintenance(ratings: DataFrame, root: str, catalog: DataFrame | None = None,
                           keep_histories_only: bool = False) -> None:
    """Keep pair sums and per-user histories current as rating rows arrive.

    A new row pairs with the user's stored rows and with the other new rows.  A
    batch stores only the sums that it adds and the histories that it changes, and
    brings one bucket of the stored state up to date.  With ``catalog`` the ranked
    similar-title result is republished after every batch.
    """
    spark = ratings.sparkSession
    stats, histories = _pair_state(root), _history_state(root)
    result_table = VersionedTable(f"{root}/similar")

    def update(batch: DataFrame, batch_id: int) -> None:
        stored = histories.read(spark, batch_id)
        if not keep_histories_only:
            stats.add(added_pair_sums(stored, batch), batch_id)
        histories.add(changed_histories(stored, batch).select("user_id", "history", "n_entries"), batch_id)
        if catalog is not None:
            titled = titles.attach_titles(similarities_from_stats(stats.read(spark)), catalog)
            ranked = ranking.filter_confident(ranking.top_neighbors(titled))
            result_table.write(ranked.select(*NEIGHBOR_COLUMNS), batch_id)

    name = "histories" if keep_histories_only else ("similar" if catalog is not None else "pairs")
    run_available(ratings.writeStream.foreachBatch(update)
                  .option("checkpointLocation", _checkpoint(root, name)))


def start_pair_stats(ratings: DataFrame, root: str) -> DataFrame:
    """Maintained pair sums, read back after the stream."""
    start_pair_maintenance(ratings, root)
    return _pair_state(root).read(ratings.sparkSession)


def start_histories(ratings: DataFrame, root: str) -> DataFrame:
    """Maintained per-user histories, read back after the stream."""
    start_pair_maintenance(ratings, root, keep_histories_only=True)
    return _history_state(root).read(ratings.sparkSession)


def start_similar_movies(ratings: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """The ranked similar-title result, republished after every batch."""
    start_pair_maintenance(ratings, root, catalog=catalog)
    table = VersionedTable(f"{root}/similar")
    return table.read(ratings.sparkSession, table.latest(ratings.sparkSession))


# Catalog lines -> current catalog.

def start_catalog_updates(lines: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Upsert streamed ``movies.dat`` lines into the catalog.

    The state keeps, per id, the starting title and the newest applied line
    number; a line replaces the current title only when its line number is
    higher, so replayed or out-of-order batches never undo newer lines.
    Returns (movie_id, title, origin) against the starting catalog.
    """
    spark = lines.sparkSession
    table = VersionedTable(f"{root}/catalog")
    start = catalog.select("movie_id", F.col("title").alias("orig_title"),
                           F.lit(True).alias("in_orig"), F.col("title").alias("title"),
                           F.lit(None).cast("bigint").alias("line_no"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = catalog_lines.catalog_ingest(batch.where(F.col("file_name") == catalog_lines.COLON_FILE))
        prior = table.latest_before(spark, batch_id)
        current = start if prior is None else table.read(spark, prior)
        u = newest.select("movie_id", F.col("title").alias("u_title"), F.col("line_no").alias("u_line"))
        take = F.col("u_line").isNotNull() & (F.col("line_no").isNull() | (F.col("u_line") > F.col("line_no")))
        merged = current.join(u, "movie_id", "full_outer").select(
            "movie_id", "orig_title", F.coalesce("in_orig", F.lit(False)).alias("in_orig"),
            F.when(take, F.col("u_title")).otherwise(F.col("title")).alias("title"),
            F.when(take, F.col("u_line")).otherwise(F.col("line_no")).alias("line_no"))
        table.write(merged, batch_id)

    run_available(lines.writeStream.foreachBatch(upsert)
                  .option("checkpointLocation", _checkpoint(root, "catalog")))
    latest = table.latest(spark)
    state = start if latest is None else table.read(spark, latest)
    origin = (F.when(~F.col("in_orig"), F.lit("inserted"))
              .when(F.col("line_no").isNull(), F.lit("kept"))
              .when(F.col("orig_title").eqNullSafe(F.col("title")), F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    return state.select("movie_id", "title", origin.alias("origin"))
