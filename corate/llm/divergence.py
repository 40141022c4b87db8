"""Which sources of a language use other words than the rest, and which words these are.

For every language the terms of at least ``MIN_DOCS`` documents are kept.  Each
source of the language, and the language itself, gives every kept term a share
of its occurrences in billionths, counting one more than there are.  Sources are
compared pairwise by the squared difference of these shares over the other's
share, summed over all kept terms; a source's own terms are those that it uses
more than its language does.

Terms are strings only where that can't be avoided:

1. Each task counts the terms of its documents and hands out one row for each.
2. Counting, choosing terms and comparing sources shuffle a 64-bit digest in
   place of the term.
3. The smallest and the largest term of each digest tell whether two terms share
   it.  The terms of such a digest are numbered and told apart by that number.
4. The text is joined back to the terms that are returned, by their digest.

A term that neither of two sources uses adds the same to their difference as any
other such term, and one that a single source uses adds the same as others with
its count.  So only terms that both use are looked at one by one, by their
numbers of occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.session import materialized

MIN_DOCS = 3
MOST_TERMS = 200
#: Different terms per document, added up, that a task gathers before it hands their counts on.
HELD_TERMS = 1 << 21

#: Letters as they count, A-Z lower-cased; all else separates terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_GROUP = ["lang", "source"]
_TERM = ["digest", "part"]


class _Numbers(dict):
    """Numbers things in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


def counted_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) of each task's documents (lang, source, text).

    ``n`` counts occurrences and ``docs`` the rows with the term.  Every language
    and source that occurs also has a row with an empty term.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, terms, keys, times = _Numbers(), _Numbers(), [], []

        def rows() -> pa.RecordBatch:
            key, n = np.concatenate(keys), np.concatenate(times)
            order = np.argsort(key)
            key, n = key[order], n[order]
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            group, term = key[first] >> 32, key[first] & 0xFFFFFFFF
            lang, source = (pa.array([g[i] for g in groups], pa.string()).take(pa.array(group)) for i in (0, 1))
            return pa.record_batch({
                "lang": lang, "source": source, "term": pa.array(list(terms), pa.binary()).cast(pa.string()).take(pa.array(term)),
                "n": pa.array(np.add.reduceat(n, first)), "docs": pa.array(np.diff(np.r_[first, len(key)]))})

        held = 0
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
                found = text.as_py().translate(_LETTERS).split()
                terms[b""]
                used, n = np.unique(np.fromiter(map(terms.__getitem__, found), np.int64, len(found)), return_counts=True)
                # Number 0 is the empty term, which stands for the group itself.
                keys.append(np.r_[0, used] | groups[lang, source] << 32)
                times.append(np.r_[0, n])
                held += len(n) + 1
                if held >= HELD_TERMS:
                    yield rows()
                    groups, terms, keys, times, held = _Numbers(), _Numbers(), [], [], 0
        if keys:
            yield rows()

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n bigint, docs bigint")


def _told_apart(counted: DataFrame, digest: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """The counts with (digest, part) for each term, and the term of each (digest, part)."""
    counted = counted.withColumn("digest", digest(F.col("term")))
    spelled = materialized(counted.where("term != ''").groupBy("digest").agg(
        F.min("term").alias("term"), F.max("term").alias("last")), "terms")
    alone = spelled.where("term = last").select("digest", F.lit(0).alias("part"), "term")
    shared = spelled.where("term < last").select("digest")
    if shared.isEmpty():
        return counted.withColumn("part", F.lit(0)), alone
    numbered = materialized(
        counted.where("term != ''").join(shared, "digest", "left_semi").select("digest", "term").distinct()
        .withColumn("part", F.row_number().over(Window.partitionBy("digest").orderBy("term"))), "terms-of-one-digest")
    return (counted.join(numbered, ["digest", "term"], "left").withColumn("part", F.coalesce("part", F.lit(0))),
            alone.unionByName(numbered))


def _share(n: str | Column, total: str) -> Column:
    """Billionths of all occurrences, counting one more of each term; exact for any count."""
    more = (F.col(n) if isinstance(n, str) else n).cast("decimal(20,0)") + 1
    return F.when(F.col("terms") > 0, F.call_function(
        "div", more * F.lit(1_000_000_000).cast("decimal(10,0)"), (F.col(total) + F.col("terms")).cast("decimal(20,0)")) + 1)


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _sql_difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _both(terms: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(source, other, value): what terms of both add to what each source's own sum has for them.

    Each term is a list of (source, share, unused), the last being the share of a
    term that the source does not use.
    """
    source, p, p0 = (column.to_numpy() for column in terms.flatten().flatten())
    last = np.repeat(terms.offsets.to_numpy()[1:] - terms.offsets.to_numpy()[0], np.diff(terms.offsets.to_numpy()))
    at, sums = np.arange(len(source)), []
    for gap in range(1, len(source)):
        i = at = at[at + gap < last[at]]
        if not len(i):
            break
        for a, b in ((i, i + gap), (i + gap, i)):
            value = (_difference(p[a], p[b]) - _difference(p[a], p0[b]) - _difference(p0[a], p[b]) + _difference(p0[a], p0[b]))
            order = np.lexsort((source[b], source[a]))
            x, y = source[a][order], source[b][order]
            first = np.flatnonzero(np.r_[True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
            sums.append((x[first], y[first], np.add.reduceat(value[order], first)))
    return tuple(map(np.concatenate, zip(*sums, strict=True))) if sums else (np.empty(0, dtype=np.int64),) * 3


def _between_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language."""
    other = groups.select("lang", *(F.col(c).alias(f"other_{c}") for c in ("id", "used", "unused")))
    pairs = groups.join(other, "lang").where("id != other_id")
    neither = pairs.select("id", "other_id", (
        (F.col("terms") - F.col("used") - F.col("other_used")) * _sql_difference("unused", "other_unused")).alias("value"))
    often = shares.groupBy("id", "share").agg(F.count(F.lit(1)).alias("times"))
    single = often.join(pairs.select("id", "other_id", "other_unused"), "id").select(F.inline(F.array(
        F.struct("id", "other_id", (F.col("times") * _sql_difference("share", "other_unused")).alias("value")),
        F.struct(F.col("other_id").alias("id"), F.col("id").alias("other_id"),
                 (F.col("times") * _sql_difference("other_unused", "share")).alias("value")))))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                yield pa.record_batch(list(_both(batch.column(0)[at:at + 4096])), names=["id", "other_id", "value"])

    both = (shares.groupBy("lang", *_TERM).agg(F.collect_list(F.struct("id", "share", "unused")).alias("sources"))
            .select("sources").mapInArrow(compared, "id bigint, other_id bigint, value bigint"))
    sums = neither.union(single).union(both).groupBy("id", "other_id").agg(F.sum("value").alias("value"))
    return (sums.join(groups.select("id", *_GROUP), "id")
            .join(groups.select(F.col("id").alias("other_id"), F.col("source").alias("item")), "other_id")
            .select(*_GROUP, "item", F.coalesce("value", F.lit(0)).alias("value")))


def _own_terms(shares: DataFrame, names: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """(lang, source, item, value, rank) of the terms that a source uses more than its language."""
    valued = shares.where("share > lang_share").select("id", *_TERM, _sql_difference("share", "lang_share").alias("value"))
    by_value = Window.partitionBy("id").orderBy(F.desc("value"))
    # Ties at the last rank all stay until their text is known.
    near_top = materialized(valued.withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= most).drop("rank"),
                            "own-terms")
    order = Window.partitionBy("id").orderBy(F.desc("value"), "item")
    return (near_top.join(names, _TERM).select("id", F.col("term").alias("item"), "value")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .join(groups.select("id", *_GROUP), "id").select(*_GROUP, "item", "value", "rank"))


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = MIN_DOCS, most_terms: int = MOST_TERMS,
                      digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` has all other sources of the language, the most different one
    first; part ``term`` has the source's own terms, ``most_terms`` at most.
    Ties go to the smaller item in UTF-8.  Terms are runs of ASCII letters and
    non-ASCII characters, A-Z lower-cased.  Null texts, languages and sources are
    read as empty; a source without terms is compared all the same.  Every row
    counts as a document, repeated or not.  Texts are read as a whole, other
    columns are ignored, and an empty table gives an empty result.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counted, names = _told_apart(materialized(counted_terms(named), "term-counts"), digest)
    uses = (counted.where("term != ''").select(*_GROUP, *_TERM, "n", "docs").repartition("lang", *_TERM)
            .groupBy("lang", *_TERM, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    same = Window.partitionBy("lang", *_TERM)
    uses = materialized(
        uses.select(*_GROUP, *_TERM, "n", F.sum("n").over(same).alias("lang_n"), F.sum("docs").over(same).alias("docs"),
                    (F.row_number().over(same.orderBy("source")) == 1).cast("int").alias("first"))
        .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    by_source = uses.groupBy(_GROUP).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("used"), F.sum("first").alias("first"))
    by_lang = by_source.groupBy("lang").agg(F.sum("first").alias("terms"), F.sum("total").alias("lang_total"))
    groups = materialized(
        counted.where("term = ''").select(_GROUP).distinct().join(by_source, _GROUP, "left").join(by_lang, "lang", "left")
        .na.fill(0, ["total", "used", "terms", "lang_total"]).withColumn("unused", _share(F.lit(0), "total"))
        .withColumn("id", F.monotonically_increasing_id()), "sources")
    shares = materialized(
        uses.join(groups, _GROUP).select("id", "lang", *_TERM, "unused", _share("n", "total").alias("share"),
                                         _share("lang_n", "lang_total").alias("lang_share")), "shares")
    order = Window.partitionBy(_GROUP).orderBy(F.desc("value"), "item")
    pairs = _between_sources(shares, groups).withColumn("rank", F.row_number().over(order))
    return (pairs.select(*_GROUP, F.lit("pair").alias("part"), "item", "value", "rank").union(
        _own_terms(shares, names, groups, most_terms).select(*_GROUP, F.lit("term").alias("part"), "item", "value", "rank")))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language in the documents table are apart, and by which terms."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
