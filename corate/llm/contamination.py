"""Benchmark passages inside training documents, found by winnowing.

A benchmark window is ``window`` consecutive words of an item; an item of fewer
words is one window as a whole.  Every document word inside an occurrence of a
window is hit.  Winnowing hashes every k words and keeps the smallest hash of
each run of w of them, with k + w - 1 = ``window``.  Any two texts that share a
window therefore keep a common fingerprint inside it, so no shared window is
missed although only about a quarter of the positions are kept.

Fingerprints of documents first pass a bitmap of the benchmark's (of fixed size,
never dropping a match), then join them by hash.  A match is extended word by
word on both sides and counts if the common run holds a whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm import bitmap, words
from corate.session import materialized

WINDOW_WORDS = 13
#: A document is contaminated if at least one in this many of its words is hit.
WORDS_PER_HIT = 20

_PRINT = {"at": "bigint", "length": "bigint", "print": "bigint", "left": "string", "inside": "string", "right": "string"}
_PRINTS = ", prints array<struct<" + ", ".join(f"{k}: {v}" for k, v in _PRINT.items()) + ">>"
_ARROW = pa.list_(pa.struct([(k, pa.int64() if v == "bigint" else pa.string()) for k, v in _PRINT.items()]))


def winnowed(grams: np.ndarray, reach: int) -> np.ndarray:
    """Positions of the rightmost smallest hash in each run of ``reach`` hashes."""
    n = len(grams) - reach + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64)
    least, at = grams[:n], np.arange(n)
    for step in range(1, reach):
        later = grams[step:step + n]
        smaller = later <= least
        least = np.where(smaller, later, least)
        at = np.where(smaller, np.arange(step, step + n), at)
    return np.unique(at)


def fingerprints(text: str | None, lengths: list[int],
                 may_match: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[int, list[dict]]:
    """Word count, and for windows of each length the fingerprints with the words around them."""
    codes, start, end = words.spans((text or "").encode(), words.ALNUM)
    tokens = words.span_hashes(codes, start, end)

    def said(first: int, last: int) -> str:
        return " ".join(codes[start[i]:end[i]].tobytes().decode() for i in range(max(first, 0), min(last, len(tokens))))

    out = []
    for length in lengths:
        k = (length + 1) // 2
        grams = words.grams(tokens, k) + np.uint64(length)
        good = np.ones(len(grams), dtype=bool) if may_match is None else may_match(grams)
        if good.any():
            at = winnowed(grams, length - k + 1)
            for i in at[good[at]].tolist():
                out.append({"at": i, "length": length, "print": int(grams[i].view(np.int64)),
                            "left": said(i + k - length, i), "inside": said(i, i + k), "right": said(i + k, i + length)})
    return len(tokens), out


def _scan(texts: DataFrame, lengths: list[int], may_match=None) -> DataFrame:
    """(id, row, n_words, prints) of a table (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints(text.as_py(), lengths, may_match) for text in batch.column(2)]
            yield pa.record_batch({"id": batch.column(0), "row": batch.column(1),
                                   "n_words": pa.array([n for n, _ in found], pa.int64()),
                                   "prints": pa.array([p for _, p in found], _ARROW)})

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.select("id", F.monotonically_increasing_id().alias("row"), "text")
            .mapInArrow(run, f"id {kind}, row bigint, n_words bigint" + _PRINTS))


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches grown to the longest common run; those shorter than a window go."""
    for batch in batches:
        rows = batch.to_pydict()
        keep, first, last = [], [], []
        for at, length, mine, item in zip(rows["at"], rows["length"], rows["own"], rows["item"], strict=True):
            # Words may hold or be blanks beyond ASCII, so only the plain blank parts them.
            a, b = ([x[side].split(" ") if x[side] else [] for side in ("left", "right")] for x in (mine, item))
            back = next((i for i, (x, y) in enumerate(zip(a[0][::-1], b[0][::-1], strict=False)) if x != y),
                        min(len(a[0]), len(b[0])))
            ahead = next((i for i, (x, y) in enumerate(zip(a[1], b[1], strict=False)) if x != y),
                         min(len(a[1]), len(b[1])))
            k = (length + 1) // 2
            keep.append(mine["inside"] == item["inside"] and back + k + ahead >= length)
            first.append(at - back)
            last.append(at + k + ahead - 1)
        yield pa.record_batch({"row": batch["row"], "item_id": batch["item_id"], "first": pa.array(first, pa.int64()),
                               "last": pa.array(last, pa.int64())}).filter(pa.array(keep, pa.bool_()))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, spans, item_ids) for every row of ``docs``.

    ``spans`` are the hit runs as (first, last) word positions from 0, sorted;
    they may overlap.  ``item_ids`` are the benchmark items with an occurring
    window.  Words are runs of ASCII letters, digits and non-ASCII characters,
    A-Z lower-cased.  Null texts have no words and no hits; items without words
    match nothing.  Repeated rows each get their own result row.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    short = _scan(items, []).where(f"n_words > 0 AND n_words < {window}").select("n_words").distinct().toPandas()
    lengths = [*sorted(int(n) for n in short["n_words"]), window]
    known = materialized(
        _scan(items, lengths).where("id IS NOT NULL").select("id", "n_words", F.explode("prints").alias("item"))
        .where((F.col("item.length") == window) | (F.col("item.length") == F.col("n_words")))
        .select(F.col("id").alias("item_id"), F.col("item.print").alias("print"),
                F.struct("item.left", "item.inside", "item.right").alias("item")).distinct(), "benchmark-prints")
    filled = bitmap.bitmap(known, "print")
    scanned = materialized(
        _scan(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), lengths,
              lambda grams: bitmap.contains(filled, grams)), "document-prints")
    kind = known.schema["item_id"].dataType.simpleString()
    hits = (scanned.select("row", F.explode("prints").alias("own"))
            .select("row", "own.at", "own.length", "own.print", "own").join(known, "print")
            .select("row", "at", "length", "own", "item", "item_id")
            .mapInArrow(_extended, f"row bigint, item_id {kind}, first bigint, last bigint")
            .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"),
                                F.collect_set("item_id").alias("item_ids")))
    return (scanned.select("row", F.col("id").alias("doc_id"), "n_words").join(hits, "row", "left")
            .select("doc_id", "n_words", F.coalesce("spans", F.array().cast(hits.schema["spans"].dataType)).alias("spans"),
                    F.coalesce("item_ids", F.array().cast(hits.schema["item_ids"].dataType)).alias("item_ids")))


def with_verdict(found: DataFrame) -> DataFrame:
    """Adds n_hit, the words inside any span, and contaminated, whether they are at least a twentieth."""
    n_hit = F.expr("""aggregate(spans, named_struct('upto', -1L, 'n', 0L), (acc, s) -> named_struct(
        'upto', greatest(acc.upto, s.last),
        'n', acc.n + greatest(0L, s.last - greatest(acc.upto, s.first - 1L))), acc -> acc.n)""")
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.sort_array(F.transform("item_ids", lambda i: i.cast("string")))
    return with_verdict(found).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), "contaminated")
