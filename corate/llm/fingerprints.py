"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

A text's fingerprint (SimHash) sums up the hashes of its word shingles bit by
bit: a bit is set if it is set in over half of them.  Texts that share most
shingles get fingerprints that differ in few bits.

All close pairs are found without comparing every two fingerprints:

1. Equal fingerprints collapse into one row by a pre-aggregated minimum.
2. Of d + 1 parts of a fingerprint, d differing bits leave one untouched.  So each
   fingerprint goes to one group per part, with those that have the same bits
   there.  A group that is still crowded is split the same way by its other bits.
   Once few bits are left, a group cannot hold more distinct fingerprints than
   they can tell apart, so no group has to be cut off.
3. In a group, sorted fingerprints form a binary trie, which is joined with
   itself: pairs of nodes are followed down together, each step where they part
   costs one bit, and a pair that has spent more than d bits goes.
4. Links are merged into classes; the smallest id names its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corate.operators.components import connected_components
from corate.operators.joins import join_spread
from corate.session import materialized

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
#: Fingerprints of a group that one task compares at once.
GROUP_ROWS = 4096
#: Rows handled together by the trie join.
_BLOCK = 1 << 17


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text in UTF-8; 0 without words.

    Words end at blanks, tabs, line feeds, vertical tabs, form feeds and carriage
    returns; A-Z are lower-cased.  Fewer than ``size`` words are one shingle.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    end = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    start = np.r_[0, end[:-1] + 1]
    size = min(size, len(tokens))
    spans = map(slice, start[:len(tokens) - size + 1].tolist(), end[size - 1:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(line.__getitem__, spans), repeat(SEED)), np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, code): the fingerprint of every row as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(text.as_py(), size) for text in batch.column(1).cast(pa.binary())),
                                np.uint64, len(batch))
            yield pa.record_batch({"doc_id": batch.column(0), "code": pa.array(codes.view(np.int64))})

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, code bigint"))


def close_pairs(codes: np.ndarray, starts: np.ndarray, most: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of codes in the same group that differ in at most ``most`` bits.

    ``codes`` are distinct and sorted within each group; ``starts`` has the first
    position of each group.  A trie node is a range of positions.  All pairs of
    nodes of one depth are followed down at once, beginning with each group's root
    beside itself.
    """
    pairs = np.empty((5, len(starts)), dtype=np.int64)
    pairs[0] = pairs[2] = starts
    pairs[1] = pairs[3] = np.r_[starts[1:], len(codes)]
    pairs[4] = 0
    pairs = pairs[:, pairs[1] - pairs[0] > 1]
    left, right = [], []
    for bit in range(63, -1, -1):
        if not pairs.shape[1]:
            break
        zeros = np.r_[0, np.cumsum((codes >> np.uint64(bit)) & np.uint64(1) == 0)]
        a, a_end, b, b_end, spent = pairs
        a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        twins = a == b
        apart = np.array([a, a_mid, b_mid, b_end, spent + 1])
        crossed = np.array([b, b_mid, a_mid, a_end, spent + 1])[:, ~twins]
        pairs = np.concatenate([np.array([a, a_mid, b, b_mid, spent]), np.array([a_mid, a_end, b_mid, b_end, spent]),
                                apart, crossed], axis=1)
        a, a_end, b, b_end, spent = pairs
        twins = a == b
        pairs = pairs[:, (spent <= most) & (a_end > a) & (b_end > b) & ~(twins & (a_end - a < 2))]
        # Two single leaves need no further steps.
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        i, j = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(codes[i] ^ codes[j]) <= most
        left.append(np.minimum(i, j)[near])
        right.append(np.maximum(i, j)[near])
        pairs = pairs[:, ~single]
    none = [np.empty(0, dtype=np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def _parts(fixed: int, parts: int) -> list[int]:
    """Masks that add to ``fixed`` one of ``parts`` runs of the other bits, as signed 64-bit numbers."""
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    masks = [(fixed & (1 << 64) - 1) | sum(1 << int(bit) for bit in run) for run in np.array_split(free, parts)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _trie_join(rows: DataFrame, most: int) -> DataFrame:
    """(a, b): names of close rows within each group of (mask, same, code, name)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(rows: np.ndarray) -> pa.RecordBatch:
            new = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            i, j = close_pairs(rows[2].view(np.uint64), np.flatnonzero(np.r_[True, new]), most)
            return pa.record_batch({"a": pa.array(rows[3, i]), "b": pa.array(rows[3, j])})

        held = np.empty((4, 0), dtype=np.int64)
        for batch in batches:
            held = np.concatenate([held, np.array([column.to_numpy() for column in batch.columns])], axis=1)
            if held.shape[1] >= _BLOCK:
                # The last group may go on in the next batch.
                last = np.flatnonzero((held[:2] != held[:2, -1:]).any(axis=0))
                cut = last[-1] + 1 if len(last) else 0
                if cut:
                    yield compared(held[:, :cut])
                    held = held[:, cut:].copy()
        if held.shape[1]:
            yield compared(held)

    # Sorted as unsigned numbers: a signed order would put codes with the first bit before the others.
    return (rows.repartition("mask", "same").sortWithinPartitions("mask", "same", F.expr("code < 0"), "code")
            .select("mask", "same", "code", "name").mapInArrow(run, "a bigint, b bigint"))


def close_codes(codes: DataFrame, most: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(a, b): names of all rows of (code, name) whose distinct codes differ in at most ``most`` bits.

    A pair may be returned once per part of the bits that it has in common.
    """
    parts = most + 1
    masks = _parts(0, parts)
    rows = codes.select("code", "name", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    found = None
    while True:
        rows = rows.withColumn("same", F.col("code").bitwiseAND(F.col("mask")))
        free = 64 - min(mask.bit_count() if mask >= 0 else (mask + (1 << 64)).bit_count() for mask in masks)
        if 1 << free <= group_rows:
            crowded = None
        else:
            crowded = materialized(rows.groupBy("mask", "same").count().where(F.col("count") > group_rows)
                                   .select("mask", "same"), "crowded-groups")
            if crowded.isEmpty():
                crowded = None
        sparse = rows if crowded is None else rows.join(crowded, ["mask", "same"], "left_anti")
        pairs = _trie_join(sparse, most)
        found = pairs if found is None else found.union(pairs)
        if crowded is None:
            return found
        finer = {mask: _parts(mask, parts) for mask in masks}
        split = F.create_map(*(x for mask, more in finer.items() for x in (F.lit(mask), F.array(*map(F.lit, more)))))
        # Two masks may be split into the same finer one.
        rows = materialized(rows.join(crowded, ["mask", "same"], "left_semi")
                            .select("code", "name", F.explode(split[F.col("mask")]).alias("mask")).distinct(), "split-groups")
        masks = [mask for more in finer.values() for mask in more]


def fingerprint_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        size: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is written in 16 hexadecimal digits.  Null, empty and blank
    texts have fingerprint 0, which is linked like any other.  ``component_id`` is
    the smallest id reachable over links of at most ``most`` differing bits; rows
    without an id are linked with nothing and have none.  Rows that share an id
    count as one document with all their links.  Texts of any length are read as a
    whole, other columns are ignored, and an empty table gives an empty result.
    """
    known = materialized(fingerprints(docs, id_col, text_col, size), "fingerprints")
    codes = materialized(known.where("doc_id IS NOT NULL").groupBy("code")
                         .agg(F.min("doc_id").alias("name"), F.count(F.lit(1)).alias("n")), "fingerprint-codes")
    links = close_codes(codes.select("code", "name"), most)
    # The same id under several fingerprints links them.
    several = known.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("code").alias("low"), F.max("code").alias("high")).where("low < high").select("doc_id")
    shared = (known.join(several, "doc_id").join(codes.select("code", "name"), "code")
              .select(F.col("doc_id").alias("a"), F.col("name").alias("b")))
    classes = connected_components(links.union(shared), "a", "b")
    named = codes.join(classes.withColumnRenamed("vertex", "name"), "name", "left").select(
        "code", "n", F.coalesce("component", "name").alias("component_id"))
    return join_spread(known, materialized(named, "fingerprint-classes"), ["code"], known.count(), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def close_fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and class of every document: three-word shingles, at most two differing bits."""
    return fingerprint_classes(spark.read.parquet(f"{folder}/documents.parquet"))
