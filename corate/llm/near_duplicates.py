"""Near-duplicate documents by an LSH forest of sorted MinHash signatures.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; a class is everything reachable over links, and its
smallest id stays.  The work is spread like this:

1. Each text becomes the hash of its shingle set and a MinHash signature.
   Documents with equal sets collapse into one representative right there, by a
   pre-aggregated minimum, however many copies there are.
2. Every tree of the forest orders the representatives by signature, each
   beginning at its own part of it.  Those that agree on the first ``MIN_DEPTH``
   hashes form a region.  Neighbours in the order share the longest prefixes, so
   a sparse region is compared down to ``MIN_DEPTH`` and a dense one only at the
   depth its ``REACH`` nearest neighbours share.  A range partitioning splits
   regions of any size.
3. Pairs whose signatures agree well enough are confirmed on their full sets.
4. Links are merged into classes.  Regions whose members are then still in
   different classes are compared once more, only across classes, and every
   likely pair close by is confirmed.
5. In a crowded region most pairs agree because all of its texts share some
   passage, which tells nothing about a pair.  Its texts get more trees, one for
   each of ``HASHES`` further hashes, that look only at minima which few of them
   have.  Texts that are more alike than the rest have such minima in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm import bitmap, words
from corate.operators.components import connected_components
from corate.operators.joins import join_spread
from corate.session import materialized

SHINGLE_WORDS = 4
MIN_PERCENT = 80
TREES = 16
TREE_HASHES = 8
HASHES = TREES * TREE_HASHES
MIN_DEPTH = 4
#: Rows compared before and after each one in a tree's order.
REACH = 32
#: The same for members of different classes, once links are merged.
FAR_REACH = 128
#: Rows of different classes from which on a region is crowded.
CROWDED = 4 * REACH
#: A minimum is telling if at most one in this many texts of a crowded region has it.
TELLING = 8
#: Of those, how many of the most alike are confirmed at least.
NEAREST = 2
#: Share of equal hashes below the threshold at which a pair is still confirmed:
#: four standard deviations of the estimate.
MARGIN = 0.14
#: The same below which, across classes, only the ``NEAREST`` are confirmed: two standard deviations.
LIKELY_MARGIN = 0.07

_rng = np.random.Generator(np.random.PCG64(7))


def _functions() -> tuple[np.ndarray, np.ndarray]:
    return (_rng.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32),
            _rng.integers(0, 1 << 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1))


_FOREST, _MORE = _functions(), _functions()


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle, none without words."""
    tokens = words.hashes((text or "").encode(), words.NON_SPACE)
    return np.unique(words.grams(tokens, min(size, max(len(tokens), 1))))


def signature(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray] = _FOREST) -> np.ndarray:
    """The minimum of the set under each of ``HASHES`` hash functions."""
    flip, scale = functions
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, ((low[at:at + 2048] ^ flip) * scale).min(axis=1), out=least)
    return least


def signatures(docs: DataFrame, id_col: str, text_col: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature, regions) per row.

    ``set_a`` and ``set_b`` identify the set; ``regions`` has one hash per tree
    over its first ``MIN_DEPTH`` minima; ``signature`` keeps a byte per minimum.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = np.arange(TREES, dtype=np.uint64)
        for batch in batches:
            n, a, b, sig, regions = [], [], [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), size)
                least = signature(found)
                first = least.reshape(TREES, TREE_HASHES)[:, :MIN_DEPTH].astype(np.uint64)
                region = tree + np.uint64(1)
                for level in range(MIN_DEPTH):
                    region = words.mixed((region + first[:, level]) * words._BASE)
                n.append(len(found))
                a.append(int(found.sum(dtype=np.uint64).view(np.int64)) if len(found) else 0)
                b.append(int(np.bitwise_xor.reduce(words.mixed(found)).view(np.int64)) if len(found) else 0)
                sig.append(least.astype(np.uint8).tobytes())
                regions.append(region.view(np.int64))
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": pa.array(n, pa.int64()),
                "set_a": pa.array(a, pa.int64()), "set_b": pa.array(b, pa.int64()),
                "signature": pa.array(sig, pa.binary()),
                "regions": pa.array(regions, pa.list_(pa.int64()))})

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary, regions array<bigint>")


def _forest_rows(reps: DataFrame) -> DataFrame:
    """(region, signature, rep, label, size) per representative and tree, for regions with different labels.

    ``size`` is the number of rows of the region.
    """
    rows = reps.select("rep", "label", F.posexplode("regions").alias("tree", "region"))
    shared = (rows.groupBy("region").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                         F.count(F.lit(1)).alias("size"))
              .where("low < high").select("region", "size"))
    skip = F.expr(f"tree * {TREE_HASHES}")
    turned: Column = F.concat(F.expr(f"substring(signature, tree * {TREE_HASHES} + 1)"),
                              F.substring(F.col("signature"), F.lit(1), skip))
    return (rows.join(shared, "region").join(reps.select("rep", "signature"), "rep")
            .select("region", turned.alias("signature"), "rep", "label", "size"))


def _telling_rows(forest: DataFrame, reps: DataFrame, docs: DataFrame, size: int) -> DataFrame | None:
    """(region, signature, rep, label, size) for texts of crowded regions, by minima that few of them share."""
    members = materialized(forest.where(F.col("size") > CROWDED).groupBy("rep", "label")
                           .agg(F.max("size").alias("crowd")), "near-duplicate-crowds")
    if members.isEmpty():
        return None
    wanted = bitmap.bitmap(members, "rep")

    def involved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bitmap.contains(wanted, batch.column(0).to_numpy())))

    def minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(HASHES, dtype=np.int64) << 32
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                least = [signature(shingle_set(text.as_py(), size), _MORE) | place for text in part.column(3)]
                yield pa.record_batch({
                    **{name: pa.array(np.repeat(part.column(i).to_numpy(), HASHES)) for i, name in enumerate(("rep", "label", "crowd"))},
                    "region": pa.array(np.concatenate(least))})

    rows = materialized(
        docs.select(F.col("id").alias("rep"), "text").mapInArrow(involved, "rep bigint, text string").join(members, "rep")
        .select("rep", "label", "crowd", "text").mapInArrow(minima, "rep bigint, label bigint, crowd bigint, region bigint"),
        "near-duplicate-minima")
    regions = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.lit(1)).alias("size"),
        ((F.min("label") < F.max("label")) & (TELLING * F.count(F.lit(1)) <= F.max("crowd"))).alias("telling"))
    return (join_spread(rows, regions, ["region"], rows.count()).where("telling").join(reps.select("rep", "signature"), "rep")
            .select("region", "signature", "rep", "label", "size"))


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("region", "signature", "rep").sortWithinPartitions("region", "signature", "rep")


def _alike(sig: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Estimated similarity: equal bytes, less those equal by chance."""
    out = np.empty(len(i))
    for at in range(0, len(i), 1 << 15):
        part = slice(at, at + (1 << 15))
        out[part] = (sig[i[part]] == sig[j[part]]).mean(axis=1)
    return (out - 1 / 256) / (1 - 1 / 256)


def _rank(of: np.ndarray, alike: np.ndarray) -> np.ndarray:
    """Place of each pair among those with the same first member, the most alike first."""
    order = np.lexsort((-alike, of))
    ranked = of[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    start = np.maximum.accumulate(np.where(first, np.arange(len(of)), 0))
    out = np.empty(len(of), dtype=np.int64)
    out[order] = np.arange(len(of)) - start
    return out


def _neighbours(rows: DataFrame, least_alike: float, likely: float, reach: int) -> DataFrame:
    """(a, b) near each other in a tree's order, alike by signature and of different labels.

    Of each row's pairs these are the ``NEAREST``, and all within ``REACH`` rows that are at least
    ``likely`` alike if the region is not crowded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            region = batch.column(0).to_numpy()
            rep, label, crowd = (batch.column(i).to_numpy() for i in (2, 3, 4))
            sig = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint8).reshape(-1, HASHES)
            old = 0
            if tail is not None:
                old = len(tail[0])
                region, rep, label, crowd, sig = (
                    np.concatenate(x) for x in zip(tail, (region, rep, label, crowd, sig), strict=True))
            left, right = [], []
            for gap in range(1, min(reach, len(region) - 1) + 1):
                i = np.flatnonzero(region[gap:] == region[:-gap])
                if not len(i):
                    break
                i = i[(i + gap >= old) & (label[i] != label[i + gap])]
                left.append(i)
                right.append(i + gap)
            if left:
                i, j = np.concatenate(left), np.concatenate(right)
                alike = _alike(sig, i, j)
                good = alike >= least_alike
                i, j, alike = i[good], j[good], alike[good]
                sure = (alike >= likely) & (j - i <= REACH) & (crowd[i] <= CROWDED)
                near = sure | (_rank(i, alike) < NEAREST) | (_rank(j, alike) < NEAREST)
                yield pa.record_batch({"a": pa.array(np.minimum(rep[i], rep[j])[near]),
                                       "b": pa.array(np.maximum(rep[i], rep[j])[near])})
            tail = region[-reach:], rep[-reach:], label[-reach:], crowd[-reach:], sig[-reach:]

    return _in_order(rows).mapInArrow(run, "a bigint, b bigint")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, min_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    wanted = bitmap.bitmap(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")

    def involved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bitmap.contains(wanted, batch.column(0).to_numpy())))

    texts = materialized(
        docs.mapInArrow(involved, "id bigint, text string").groupBy("id").agg(F.min("text").alias("text")),
        "near-duplicate-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, own = [], None, None
            for b, x, y in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                if b != last:
                    last, own = b, shingle_set(y.as_py(), size)
                other = shingle_set(x.as_py(), size)
                both = np.sort(np.concatenate((own, other)))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= min_percent * (len(both) - common))
            yield pa.record_batch({"a": batch.column(0), "b": batch.column(1)}).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Words are runs of non-blank characters, A-Z lower-cased.  A text of fewer
    than ``size`` words counts as one shingle.  Null, empty and blank texts have
    no shingle and are linked with nothing; so are rows without an id, whose
    ``component_id`` is null and ``kept`` true.  Rows that share an id count as
    one document that has all their links.  An empty table gives an empty result.
    """
    signed = materialized(signatures(docs, id_col, text_col, size), "near-duplicate-signatures")
    reps = materialized(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
        .agg(F.min(F.struct("doc_id", "signature", "regions")).alias("r"))
        .select("set_a", "set_b", F.col("r.doc_id").alias("rep"), "r.signature", "r.regions"), "near-duplicate-sets")

    texts = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
             .where("id IS NOT NULL AND text IS NOT NULL"))
    least, likely = min_percent / 100 - MARGIN, min_percent / 100 - LIKELY_MARGIN

    def links(pairs: DataFrame) -> DataFrame:
        return _confirmed(materialized(pairs.distinct(), "near-duplicate-pairs"), texts, size, min_percent)

    near = links(_neighbours(_forest_rows(reps.withColumn("label", F.col("rep"))), least, np.inf, REACH))
    classes = connected_components(near, "a", "b").select(F.col("vertex").alias("rep"), "component")
    label = F.coalesce("component", "rep").alias("label")
    apart = materialized(_forest_rows(reps.join(classes, "rep", "left").select("rep", "signature", "regions", label)),
                         "near-duplicate-regions")
    pairs = _neighbours(apart, likely, likely, FAR_REACH)
    telling = _telling_rows(apart, reps, texts, size)
    if telling is not None:
        pairs = pairs.union(_neighbours(telling, least, likely, REACH))
    classes = connected_components(classes.toDF("a", "b").union(links(pairs)), "a", "b")
    labelled = (signed.join(reps.select("set_a", "set_b", "rep"), ["set_a", "set_b"], "left")
                .join(classes.select(F.col("vertex").alias("rep"), "component"), "rep", "left"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "rep", "doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), own)
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"),
                           F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: four-word shingles, 80 percent similarity."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
