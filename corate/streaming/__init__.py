"""Structured Streaming jobs: ingest, de-duplication, windows and maintained results.

Streams read a folder into which Parquet files arrive (``arrivals``).
Append-only outputs use Spark's file sink, which commits each micro-batch
exactly once through its own log.  Maintained tables (pair sums, histories,
the catalog, published results) are updated in ``foreachBatch`` and stored
as versions named by the batch id: batch ``b`` reads the newest complete
version before ``b`` and writes version ``b``, so a batch replayed after a
restart recomputes the same version and nothing is counted twice.
"""
