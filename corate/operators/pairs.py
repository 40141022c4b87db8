"""Co-ratings: every pair of one user's ratings on two different movies.

A co-rating is two rating rows of the same user on different movie ids, the
lower id first.  Repeated rows are distinct rows, so ``k`` rows on one movie
and ``m`` on another give ``k * m`` co-ratings.

Plan shape, designed for very skewed data:

1. **Copies are collapsed first.**  Rows equal in (user, movie, rating) become
   one row with a ``weight`` (a partial aggregation, so even a group of copies
   holding a third of all rows is combined map-side before any shuffle).
   The pair sums are additive, so weights multiply instead of rows repeating.
2. **Heavy users are split into blocks.**  Pairing is quadratic in a user's
   history, so a user with more than ``block_rows`` distinct entries is cut
   into ``k`` blocks by a hash of the entry.  Every entry is sent to the ``k``
   block pairs it belongs to, and each block pair becomes its own join key, so
   one user's pairs spread over ``k * (k + 1) / 2`` tasks.  Ordinary users
   have ``k = 1`` and a single key.  The hash is of the data, so a recomputed
   partition after an executor loss lands in the same blocks.
3. **One self-join.**  Both join sides are the same DataFrame, so the shuffle
   that collapses copies is written once.
4. **Partitions sized by work, not bytes.**  Pair output is quadratic in a
   user's entries, so the join's partition count comes from the estimated
   number of candidate pairs
   rather than from input size, which adaptive execution would otherwise
   coalesce to very few tasks.  The estimate is one extra aggregation by
   user, far cheaper than the quadratic pairing it sizes.
5. **Sums travel as lists.**  Most movie pairs share few raters, so partial
   sums per pair would be nearly as many rows as there are co-ratings.  To sum
   per pair, each entry is joined with its user's other entries as one list
   instead, and the lists go to the task of the entry's movie, which adds up all
   pairs of that movie.  Of two movies the less popular one keeps the list, so a
   movie that nearly everyone rated does not land in one task with all its pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct (movie, rating) entries per user above which the user is split.
DEFAULT_BLOCK_ROWS = 2048
# Candidate pairs one join task should enumerate, and the most tasks to ask for.
PAIRS_PER_TASK = 20_000_000
MAX_PAIR_TASKS = 200_000
# Tasks that sum pairs for each one that makes them: such a task holds a row for each of its pairs.
SUM_TASKS = 4
# Movies that are told apart by popularity; each other one has less than a 1,000th of the entries.
POPULAR_MOVIES = 1_000


def rated_rows(ratings: DataFrame) -> DataFrame:
    """Rows with a non-null rating (NaN counts), as (user_id, movie_id, rating)."""
    return (ratings.where(F.col("rating").isNotNull())
            .select("user_id", "movie_id", "rating"))


def weighted_ratings(rated: DataFrame) -> DataFrame:
    """Collapse copies: one row per (user_id, movie_id, rating) with its ``weight``."""
    return (rated.groupBy("user_id", "movie_id", "rating")
            .agg(F.count(F.lit(1)).alias("weight")))


def _entries() -> Column:
    """The number of weighted rows; it reads the weight, so that the shuffle that made it serves again."""
    return F.count(F.when(F.col("weight") > 0, 1))


def _blocked(weighted: DataFrame, block_rows: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Attach block-pair join keys, replicating entries of heavy users.

    At most one user in ``block_rows`` entries is heavy, so these few go to every task.
    """
    heavy = F.broadcast(weighted.groupBy("user_id").agg(_entries().alias("entries"))
                        .where(F.col("entries") > block_rows)
                        .select("user_id", F.ceil(F.col("entries") / F.lit(block_rows))
                                .cast("int").alias("blocks")))
    k = F.coalesce(F.col("blocks"), F.lit(1))
    blk = F.pmod(F.xxhash64("movie_id", "rating", *carry), k).cast("int")
    keep = ["user_id", "movie_id", "rating", "weight", *carry]
    return (weighted.join(heavy, "user_id", "left")
            .select(*keep, blk.alias("blk"), k.alias("k"))
            .select("*", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("other"))
            .select(*keep, "blk", "other",
                    (F.least("blk", "other") * F.col("k") + F.greatest("blk", "other"))
                    .alias("block_pair")))


def pair_partitions(entries: DataFrame) -> int:
    """Join partitions for pairing the rows (or weighted entries) of ``entries``.

    At least the session's shuffle partitions and default parallelism; more
    when the estimated candidate pairs (sum over users of rows^2 / 2) exceed
    ``PAIRS_PER_TASK`` per task.  Counting raw rows needs only a partial
    aggregation of the scan and bounds the work on the collapsed entries.
    """
    spark = entries.sparkSession
    base = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               spark.sparkContext.defaultParallelism)
    n = F.col("n").cast("double")
    work = (entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.sum(n * n / 2)).first()[0]) or 0.0
    return int(max(base, min(MAX_PAIR_TASKS, math.ceil(work / PAIRS_PER_TASK))))


def _pair_join(weighted: DataFrame, block_rows: int, carry: tuple[str, ...] = (),
               condition=None, partitions: int | None = None) -> DataFrame:
    """Self-join of blocked entries on (user, block pair) with movie_a < movie_b.

    ``condition(a, b)`` may add a predicate on the two sides' carried columns,
    which is evaluated inside the join so unwanted pairs are never produced.
    """
    side = _blocked(weighted, block_rows, carry).repartition(
        partitions or pair_partitions(weighted), "user_id", "block_pair")
    a, b = side.alias("a"), side.alias("b")
    on = ((F.col("a.user_id") == F.col("b.user_id"))
          & (F.col("a.block_pair") == F.col("b.block_pair"))
          & (F.col("a.movie_id") < F.col("b.movie_id"))
          & ((F.col("a.blk") != F.col("b.blk")) | (F.col("a.blk") == F.col("a.other"))))
    if condition is not None:
        on = on & condition(lambda c: F.col(f"a.{c}"), lambda c: F.col(f"b.{c}"))
    return a.join(b, on)


def weighted_co_ratings(weighted: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                        carry: tuple[str, ...] = (), condition=None,
                        partitions: int | None = None) -> DataFrame:
    """Co-ratings of weighted entries: (user_id, movie_a, movie_b, rating_a, rating_b, weight).

    ``weight`` is the number of row-level co-ratings the line stands for.
    Carried columns come out as ``<name>_a`` and ``<name>_b``.
    """
    joined = _pair_join(weighted, block_rows, carry, condition, partitions)
    extra = [F.col(f"{s}.{c}").alias(f"{c}_{s}") for c in carry for s in ("a", "b")]
    return joined.select(
        F.col("a.user_id").alias("user_id"),
        F.col("a.movie_id").alias("movie_a"),
        F.col("b.movie_id").alias("movie_b"),
        F.col("a.rating").alias("rating_a"),
        F.col("b.rating").alias("rating_b"),
        (F.col("a.weight") * F.col("b.weight")).alias("weight"),
        *extra,
    )


def co_rated_pairs(ratings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Row-level co-ratings: (user_id, movie_a, movie_b, rating_a, rating_b).

    Rows with a null rating are ignored.  Each weighted line is expanded back
    into its row pairs locally after the join (two streaming explodes, so no
    single array grows beyond one group of copies).
    """
    rated = rated_rows(ratings)
    joined = _pair_join(weighted_ratings(rated), block_rows, partitions=pair_partitions(rated))
    return (joined
            .select(F.col("a.user_id").alias("user_id"),
                    F.col("a.movie_id").alias("movie_a"),
                    F.col("b.movie_id").alias("movie_b"),
                    F.col("a.rating").alias("rating_a"),
                    F.col("b.rating").alias("rating_b"),
                    F.explode(F.sequence(F.lit(1), F.col("a.weight"))).alias("_ca"),
                    F.col("b.weight").alias("_wb"))
            .select("user_id", "movie_a", "movie_b", "rating_a", "rating_b",
                    F.explode(F.sequence(F.lit(1), F.col("_wb"))).alias("_cb"))
            .drop("_cb"))


def _lists(weighted: DataFrame, block_rows: int, carry: tuple[str, ...], condition, partitions: int) -> DataFrame:
    """Each entry with the lists of the same user's entries on more popular movies.

    Columns: anchor (the entry's movie), the entry's rating, weight and carried
    columns, and the arrays others, and <column>_of for each of those columns.
    """
    known = weighted.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    popular = (known.groupBy("movie_id").agg(_entries().alias("place"))
               .orderBy(F.desc("place"), "movie_id").limit(POPULAR_MOVIES))
    side = (_blocked(known, block_rows, carry).join(F.broadcast(popular), "movie_id", "left")
            .withColumn("place", F.coalesce("place", F.lit(0)))
            .repartition(partitions, "user_id", "block_pair"))
    values = ["rating", "weight", *carry]
    lists = (side.groupBy("user_id", "block_pair", "blk", "other")
             .agg(F.sort_array(F.collect_list(F.struct("place", "movie_id", *values))).alias("entries"))
             .select("*", F.col("entries.place").alias("places"), F.col("entries.movie_id").alias("movies"),
                     *[F.col(f"entries.{c}").alias(f"all_{c}") for c in values],
                     F.element_at("entries", -1)["place"].alias("last_place"), F.element_at("entries", -1)["movie_id"].alias("last_id")))
    a, b = side.alias("a"), lists.alias("b")
    more_popular = (F.col("a.place") < F.col("b.last_place")) | (
        (F.col("a.place") == F.col("b.last_place")) & (F.col("a.movie_id") < F.col("b.last_id")))
    joined = a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.block_pair") == F.col("b.block_pair"))
                    & more_popular & ((F.col("a.blk") != F.col("b.blk")) | (F.col("a.blk") == F.col("a.other"))))

    def earlier(place: Column, movie: Column) -> Column:
        return (place < F.col("a.place")) | ((place == F.col("a.place")) & (movie <= F.col("a.movie_id")))

    # More popular entries are the end of a list: in the entry's own list from its place on, in another block's after those before it.
    before = F.when(F.col("a.blk") == F.col("b.blk"), F.array_position("b.movies", F.col("a.movie_id"))).otherwise(
        F.size(F.filter(F.zip_with("b.places", "b.movies", earlier), lambda found: found)))
    kept = [F.col("a.movie_id").alias("anchor"), *[F.col(f"a.{c}").alias(c) for c in values]]
    begin, size = (before + 1).cast("int").alias("begin"), F.size("b.movies").alias("size")
    if condition is None:
        # Slices of plain numbers are copied much faster than slices of entries.
        rest = {"others": "movies", **{f"{c}_of": f"all_{c}" for c in values}}
        return (joined.select(*kept, begin, size, *[F.col(f"b.{c}") for c in rest.values()])
                .select("anchor", *values, *[F.slice(c, F.col("begin"), F.col("size")).alias(name) for name, c in rest.items()]))
    found = F.filter(F.slice("b.entries", begin, size), lambda other: condition(lambda c: F.col(f"a.{c}"), lambda c: other[c]))
    return (joined.select(*kept, found.alias("found"))
            .select("anchor", *values, F.col("found.movie_id").alias("others"),
                    *[F.col(f"found.{c}").alias(f"{c}_of") for c in values]))


def sum_pairs(weighted: DataFrame, *sums: Column, block_rows: int = DEFAULT_BLOCK_ROWS, carry: tuple[str, ...] = (),
              condition=None, partitions: int | None = None) -> DataFrame:
    """(movie_a, movie_b, ...): aggregates over the co-ratings of each movie pair.

    ``sums`` are aggregates of the columns that ``weighted_co_ratings`` gives
    (without ``user_id``).  ``condition(a, b)`` as there; it must hold for both
    orders of a pair or for neither.
    """
    partitions = partitions or pair_partitions(weighted)
    values = ["rating", "weight", *carry]
    found = (_lists(weighted, block_rows, carry, condition, partitions)
             .repartition(partitions * SUM_TASKS, "anchor")
             .select("*", F.posexplode_outer("others").alias("at", "other"))
             .where(F.col("other") != F.col("anchor"))
             .select("anchor", "other", *values, *[F.get(f"{c}_of", F.col("at")).alias(f"{c}_of") for c in values]))
    first = F.col("anchor") < F.col("other")
    sides = [column for c in ("rating", *carry) for column in (
        F.when(first, F.col(c)).otherwise(F.col(f"{c}_of")).alias(f"{c}_a"),
        F.when(first, F.col(f"{c}_of")).otherwise(F.col(c)).alias(f"{c}_b"))]
    # The anchor follows from the pair; as a key it tells Spark that all rows of a pair are in one task.
    return (found.select("anchor", F.least("anchor", "other").alias("movie_a"), F.greatest("anchor", "other").alias("movie_b"),
                         (F.col("weight") * F.col("weight_of")).alias("weight"), *sides)
            .groupBy("anchor", "movie_a", "movie_b").agg(*sums).drop("anchor"))


def _stat_sums() -> list[Column]:
    """sum_xx, sum_yy, sum_xy and co_count of weighted co-ratings."""
    w = F.col("weight").cast("double")
    x, y = F.col("rating_a"), F.col("rating_b")
    return [F.sum(w * x * x).alias("sum_xx"),
            F.sum(w * y * y).alias("sum_yy"),
            F.sum(w * x * y).alias("sum_xy"),
            F.sum("weight").cast("bigint").alias("co_count")]


def pair_sums(co_ratings: DataFrame) -> DataFrame:
    """Per (movie_a, movie_b): sum_xx, sum_yy, sum_xy and co_count of weighted co-ratings."""
    return co_ratings.groupBy("movie_a", "movie_b").agg(*_stat_sums())


def pair_stats(ratings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sums of squares, cross products and co-rating counts per movie pair."""
    rated = rated_rows(ratings)
    return pair_stats_from_weighted(weighted_ratings(rated), block_rows, partitions=pair_partitions(rated))


def pair_stats_from_weighted(weighted: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, **options) -> DataFrame:
    """``pair_stats`` for input already collapsed to (user_id, movie_id, rating, weight).

    ``options`` are those of ``sum_pairs``.
    """
    return sum_pairs(weighted, *_stat_sums(), block_rows=block_rows, **options)
