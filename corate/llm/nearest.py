"""Exact search for the highest inner products, with pivots to rule vectors out.

Vectors are scaled to whole numbers, so scores are exact.  Each vector's distances
to ``PIVOTS`` pivots are computed once.  For a query q and a vector x every pivot p
gives |d(q, p) - d(x, p)| <= d(q, x); the largest of these lower bounds, with both
lengths, limits their inner product from above.  Vectors are evaluated in the order
of that limit until the k-th best score found is higher than all that remain.

Queries are handled in blocks of about ``BLOCK``.  A block is sent to all tasks;
every task searches its own vectors and hands on k rows per query.  Its result is
stored before the next block is fetched, so Spark's driver holds one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.session import materialized

PIVOTS = 48
BLOCK = 4096
SCALE = 256
#: Vectors evaluated for a query before the first look at its limit; twice as many before each next one.
_STRIDE = 32
#: Vectors compared with the queries at a time.
_ROWS = 2048


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """(id, v) with v = floor(scale * x); vectors that are null, empty or hold null, NaN or infinity are left out."""
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("bigint").alias("id"),
                    F.transform(values, lambda x: F.floor(x * scale).cast("double")).alias("v")))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_block(queries: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray, vectors: np.ndarray, apart: np.ndarray,
                 best: list[tuple[np.ndarray, np.ndarray]], k: int) -> int:
    """Improve each query's ``best`` (scores, ids) by these vectors; gives how many products were computed."""
    query_ids, query, query_apart = queries
    size, done = (vectors * vectors).sum(axis=1), 0
    for i in range(len(query)):
        near = np.abs(apart - query_apart[i]).max(axis=1)
        limit = (size + query[i] @ query[i] - near * near) / 2 + 1e-3 * (1 + near)
        limit[ids == query_ids[i]] = -np.inf
        scores, found = best[i]
        least = scores[-1] if len(scores) == k else -np.inf
        open_ = np.flatnonzero((limit >= least) & (limit > -np.inf))
        open_ = open_[np.argsort(-limit[open_], kind="stable")]
        at, stride = 0, _STRIDE
        while at < len(open_) and limit[open_[at]] >= least:
            some = open_[at:at + stride]
            at, stride = at + stride, 2 * stride
            done += len(some)
            scores, found = np.r_[scores, vectors[some] @ query[i]], np.r_[found, ids[some]]
            top = _best(scores, found, k)
            scores, found = scores[top], found[top]
            least = scores[-1] if len(scores) == k else -np.inf
        best[i] = scores, found
    return done


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` highest inner products of each query with other ids.

    Both tables are (id, v) as ``whole_vectors`` gives them.  Ties go to the
    smaller id; a query gets fewer rows if there are fewer vectors.  Vectors of
    another length than the query's score nothing with it and are left out.
    Rows that share an id are candidates of their own, but not for a query of that
    id; queries that share one get the ``k`` highest products of all of them.
    """
    lengths = [r[0] for r in vectors.select(F.size("v")).distinct().collect()]
    parts = [_same_length(vectors.where(F.size("v") == n), queries.where(F.size("v") == n), k) for n in sorted(lengths)]
    out = parts[0] if parts else _ranked(queries.selectExpr("id AS query_id", "id", "0L AS score").limit(0), k)
    for more in parts[1:]:
        out = out.union(more)
    return out


def _ranked(rows: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _same_length(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    def table(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = rows.column("id").to_numpy()
        return ids, np.array(rows.column("v").combine_chunks().flatten()).reshape(len(ids), -1)

    pivots = table(vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toArrow())[1]
    blocks = max(-(-queries.count() // BLOCK), 1)
    found = None
    for b in range(blocks):
        ids, query = table(queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow())
        asked = ids, query, _distances(query, pivots) if len(query) else query

        def run(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            best = [(np.empty(0), np.empty(0, dtype=np.int64))] * len(asked[0])
            for batch in batches:
                for at in range(0, batch.num_rows if len(asked[0]) else 0, _ROWS):
                    own, v = table(pa.Table.from_batches([batch.slice(at, _ROWS)]))
                    search_block(asked, own, v, _distances(v, pivots), best, k)
            n = [len(s) for s, _ in best]
            if sum(n):
                yield pa.record_batch({"query_id": pa.array(np.repeat(asked[0], n)),
                                       "id": pa.array(np.concatenate([f for _, f in best])),
                                       "score": pa.array(np.concatenate([s for s, _ in best]).astype(np.int64))})

        rows = materialized(_ranked(vectors.mapInArrow(run, "query_id bigint, id bigint, score bigint"), k), "nearest")
        found = rows if found is None else found.union(rows)
    return found


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like each fiftieth one, among all embeddings."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return top_products(vectors, vectors.where("id % 50 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
