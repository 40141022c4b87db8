"""Packing of tokenized documents into training sequences of fixed length.

Documents are dealt at random over partitions, and each partition packs its own
in groups of about ``GROUP_TOKENS`` tokens, so no task ever holds more than one
group.  A document longer than a sequence fills whole sequences first.  What is
left goes by first-fit decreasing: the longest rest first, each into the first
sequence with room, found in a tournament tree whose inner nodes hold the
largest room below them.  Rests that would open a new sequence near the end of a
group are cut to fill the room that is left instead, so padding stays small.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.tokens import WordIds

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_TOKENS = 1 << 22
VOCABULARY = "word_bpe_49k.json"


class Rooms:
    """Tournament tree over the free room of sequences, all empty at first."""

    def __init__(self, room: int, places: int):
        self.leaves = 1 << max(places - 1, 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Use room in the first sequence that has enough; gives its place."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            if most[at] < size:
                at += 1
        place = at - self.leaves
        most[at] -= size
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return place


def packed(lengths: list[int], room: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) pieces of documents with these token counts."""
    pieces, rests, n = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length - length % room
        for start in range(0, whole, room):
            pieces.append((doc, start, room, n, 0))
            n += 1
        if length > whole:
            rests.append((length - whole, doc, whole))
    rests.sort(key=lambda r: (-r[0], r[1]))
    tree, bins = Rooms(room, len(rests)), []
    for size, doc, start in rests:
        place = tree.take(size)
        if place == len(bins):
            bins.append([])
        bins[place].append((doc, start, size))
    # Sequences with the least in them are emptied, piece by piece, into the room left in fuller ones.
    fill = [sum(size for *_, size in b) for b in bins]
    order = sorted(range(len(bins)), key=lambda i: -fill[i])
    into, out = 0, len(order) - 1
    while into < out:
        a, b = order[into], order[out]
        free = room - fill[a]
        if not free:
            into += 1
        elif not bins[b]:
            out -= 1
        else:
            doc, start, size = bins[b].pop()
            moved = min(free, size)
            bins[a].append((doc, start + size - moved, moved))
            if moved < size:
                bins[b].append((doc, start, size - moved))
            fill[a] += moved
            fill[b] -= moved
    for content in bins:
        offset = 0
        for doc, start, size in content:
            pieces.append((doc, start, size, n, offset))
            offset += size
        n += bool(content)
    return pieces


@lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


_SCHEMA = ("doc_id {}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
           "sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   room: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """A row per piece: which tokens of which document lie where in which sequence.

    A document's tokens are its text's ids and then ``end_id``, so a null or
    empty text is that single token.  The tokenizer must drop white space.  ``ids_crc32`` is the checksum of the
    piece's ids.  Pieces fill each sequence from offset 0 without a gap.  Rows
    that repeat are packed each on their own; an empty table gives no piece.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition)
        kind = None
        ids: list = []
        tokens: list[bytes] = []
        held = 0
        sequence = TaskContext.get().partitionId() << 32

        def group() -> pa.RecordBatch:
            nonlocal ids, tokens, held, sequence
            pieces = packed([len(t) // 4 for t in tokens], room)
            doc, start, length, place, offset = (list(c) for c in zip(*pieces, strict=True))
            out = pa.record_batch({
                "doc_id": pa.array([ids[d] for d in doc], kind), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(tokens[d][4 * s:4 * (s + n)])
                                       for d, s, n in zip(doc, start, length, strict=True)], pa.int64()),
                "doc_tokens": pa.array([len(tokens[d]) // 4 for d in doc], pa.int64()),
                "sequence_id": pa.array([sequence + p for p in place], pa.int64()),
                "offset": pa.array(offset, pa.int64())})
            sequence += max(place) + 1
            ids, tokens, held = [], [], 0
            return out

        for batch in batches:
            kind = batch.column(0).type
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(i)
                tokens.append(words.of(text.as_py() or "") + end)
                held += len(tokens[-1]) // 4
                if held >= GROUP_TOKENS:
                    yield group()
        if ids:
            yield group()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    dealt = rows.withColumn("deal", F.xxhash64("doc_id", F.length("text"), F.substring("text", 1, 64)))
    return (dealt.repartition("deal").sortWithinPartitions("deal", "doc_id", "text").select("doc_id", "text")
            .mapInArrow(run, _SCHEMA.format(rows.schema["doc_id"].dataType.simpleString())))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
