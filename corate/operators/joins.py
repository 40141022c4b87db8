"""Joins that check sizes before broadcasting and that spread keys with many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.session import materialized

# Rows up to which a lookup side is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(stored: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``stored`` has at most ``max_rows`` rows, found without reading many more than that."""
    return stored.limit(max_rows + 1).count() <= max_rows


#: Rows of one key that a single task can well take.
LIGHT_ROWS = 10_000
#: Keys with more rows than that are sent to all tasks; there are never more of them than this.
HEAVY_KEYS = 100_000


def join_spread(rows: DataFrame, lookup: DataFrame, keys: list[str], n_rows: int, how: str = "inner",
                light_rows: int = LIGHT_ROWS) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, whatever share of the rows one key holds.

    ``lookup`` has a column ``n``, the number of rows with that key, and ``n_rows``
    is the number of all rows.  Keys above ``light_rows`` (or a 100,000th of all
    rows, if that is more) go to every task, so their rows stay where they are.
    That their number is bounded follows from the threshold.  All other keys are
    joined by shuffling.  ``rows`` is read several times and should be stored.
    ``how`` is inner or left; a null key matches nothing.
    """
    most = max(light_rows, n_rows // HEAVY_KEYS)
    if n_rows <= most:
        return rows.join(lookup.drop("n"), keys, how)
    heavy = F.broadcast(lookup.where(F.col("n") > most).drop("n"))
    light = lookup.where(F.col("n") <= most).drop("n")
    columns = [*rows.columns, *(c for c in light.columns if c not in keys)]
    return (rows.join(heavy, keys).select(columns)
            .union(rows.join(heavy.select(keys), keys, "left_anti").join(light, keys, how).select(columns)))


def join_dealt(rows: DataFrame, lookup: DataFrame, keys: list[str], sizes: DataFrame, deal_by: str,
               how: str = "inner", light_rows: int = LIGHT_ROWS) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with many rows per key, splitting the keys that hold many ``rows``.

    ``sizes`` is (key, n): for each value of the first of ``keys``, how many
    ``rows`` have it at most.  The rows of a value with more than ``light_rows``
    (or a 100,000th of all, if that is more) are dealt over n / light_rows parts
    by a hash of their column ``deal_by``, and its lookup rows are copied to every
    part, so that no task gets all rows of one value.  The threshold bounds how
    many values are split; only their numbers of parts go to every task.  ``how``
    is inner or left; a null key matches nothing.
    """
    key = keys[0]
    counted = materialized(sizes, "key-sizes")
    most = max(light_rows, (counted.agg(F.sum("n")).first()[0] or 0) // HEAVY_KEYS)
    parts = F.broadcast(counted.where(F.col("n") > most).select(
        F.col(key), F.ceil(F.col("n") / F.lit(most)).cast("int").alias("_parts")))
    n_parts = F.coalesce("_parts", F.lit(1))
    dealt = (rows.join(parts, key, "left")
             .withColumn("_part", F.pmod(F.xxhash64(deal_by), n_parts).cast("int")).drop("_parts"))
    copied = (lookup.join(parts, key, "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), n_parts - 1))).drop("_parts"))
    return dealt.join(copied, [*keys, "_part"], how).drop("_part")
