"""Stream sources, run helpers and state tables that follow the batches of a stream."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from corate.sources import stages

_VERSION = re.compile(r"^v=(\d+)$")


def arrivals(spark: SparkSession, folder: str, schema: StructType,
             files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the source asks)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


@dataclass(frozen=True)
class VersionedTable:
    """A table kept as versions ``v=<batch id>`` under ``root``.

    Each version is written as a write-once attempt; a version exists once
    one of its attempts has committed, and the newest committed attempt is
    the one read.  A batch replayed after a restart adds an attempt instead
    of deleting anything.
    """

    root: str

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def versions(self, spark: SparkSession) -> list[int]:
        found = []
        for name, full in stages.child_folders(spark, self.root):
            m = _VERSION.match(name)
            if m and stages.latest_attempt(spark, full) is not None:
                found.append(int(m.group(1)))
        return sorted(found)

    def latest_before(self, spark: SparkSession, version: int) -> int | None:
        older = [v for v in self.versions(spark) if v < version]
        return older[-1] if older else None

    def latest(self, spark: SparkSession) -> int | None:
        found = self.versions(spark)
        return found[-1] if found else None

    def read(self, spark: SparkSession, version: int) -> DataFrame:
        return stages.read_attempt(spark, self.path(version))

    def write(self, df: DataFrame, version: int) -> None:
        stages.write_attempt(df, self.path(version))


@dataclass(frozen=True)
class KeyedState:
    """A table by key that every batch changes a little, without being written anew.

    Keys fall into ``buckets`` by hash.  A batch stores the rows that it adds, and
    brings one bucket up to date: its last full copy and all that was added since
    become a new full copy.  Buckets take turns, so a batch writes its own rows and
    one part in ``buckets`` of the state, and reading takes one full copy of each
    bucket and what the batches since then have added to it.

    ``merge`` makes one row per key out of several (columns of ``schema`` and
    ``batch``, the id of the batch that added the row).  Both folders of a batch are
    write-once attempts.  A batch counts once its full copy is stored, so one that
    stopped halfway can be run again.
    """

    root: str
    schema: str
    keys: tuple[str, ...]
    merge: Callable[[DataFrame], DataFrame]
    buckets: int = 16

    @property
    def _added(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/added")

    @property
    def _full(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/full")

    def _rows(self, spark: SparkSession, versions: list[int], bucket: int | None = None) -> DataFrame:
        """Full copies and later additions of one bucket or all, as the given batches left them."""
        found = spark.createDataFrame([], f"{self.schema}, batch bigint")
        parts, current = [found], set()
        # From the newest batch back: what it added counts for buckets without a newer full copy.
        for i in range(len(versions) - 1, -1, -1):
            own, version = i % self.buckets, versions[i]
            if bucket in (None, own) and own not in current:
                parts.append(self._stored(spark, self._full, version).where(F.col("bucket") == own))
            current.add(own)
            if len(current) == self.buckets or bucket in current:
                break
            rest = ~F.col("bucket").isin(*current) if bucket is None else F.col("bucket") == bucket
            parts.append(self._stored(spark, self._added, version).where(rest))
        return reduce(DataFrame.unionByName, (p.select(*found.columns) for p in parts))

    def _stored(self, spark: SparkSession, table: VersionedTable, version: int) -> DataFrame:
        folder = stages.latest_attempt(spark, table.path(version))
        return spark.read.schema(f"{self.schema}, batch bigint, bucket int").parquet(folder)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """One row per key after all complete batches, or after those with an id under ``before``."""
        done = [v for v in self._full.versions(spark) if before is None or v < before]
        return self.merge(self._rows(spark, done))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch; adding the same batch again replaces it."""
        spark = rows.sparkSession
        done = [v for v in self._full.versions(spark) if v < batch_id]
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        # Few files a bucket, but a large bucket is written by several tasks.
        stages.write_attempt(rows.withColumns({"batch": F.lit(batch_id).cast("bigint"), "bucket": bucket})
                             .hint("rebalance", "bucket"), self._added.path(batch_id), ("bucket",))
        own = len(done) % self.buckets
        added = self._stored(spark, self._added, batch_id).where(F.col("bucket") == own).drop("bucket")
        full = self.merge(self._rows(spark, done, own).unionByName(added))
        stages.write_attempt(full.withColumns({"batch": F.lit(batch_id).cast("bigint"), "bucket": F.lit(own)}),
                             self._full.path(batch_id), ("bucket",))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The union of the newest committed attempt of every ``batch=<id>`` folder,
    or of those with an id under ``before``."""
    folders = [(int(name.removeprefix("batch=")), full) for name, full in stages.child_folders(spark, root)
               if name.startswith("batch=")]
    chosen = [stages.latest_attempt(spark, full) for batch_id, full in folders
              if before is None or batch_id < before]
    chosen = [p for p in chosen if p is not None]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*chosen)
