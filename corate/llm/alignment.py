"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text into pieces; A's and B's tokens are linked where
their bytes overlap.  The places where tokens of both end cut the text into
groups, which say how one tokenizer writes what the other one writes.

Links are matrix products.  A text has one incidence matrix per tokenizer, tokens
by bytes, in compressed rows (CSR).  Row by row (Gustavson), the product A x B'
adds up the rows of B' that a row of A points at, so its entries are the linked
tokens with the number of bytes that they share.  The same product of the
matrices tokens by groups links all tokens that share a group.

Texts are aligned together, one after the other, and multiplied in blocks that
end where a group does, so no link is cut and long texts need no more memory.

Counting how often two ids are linked takes the whole corpus.  The links are
stored with the documents; the counts of the most frequent pairs, up to a fixed
number, go to every task, and only links of rarer pairs are joined to theirs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corate.llm.tokens import _byte_letters
from corate.session import materialized

TOKENIZER_A = "byte_bpe_50k.json"
TOKENIZER_B = "piece_bpe_32k.model"
#: Pairs of ids whose counts are sent to every task.
FREQUENT_PAIRS = 1 << 20
#: Bytes of texts that are encoded together, and that one product covers unless a group is longer.
_TOGETHER = 1 << 18
_MANY_BLANKS = 100_000
#: How a byte-level tokenizer splits a text before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Rows(NamedTuple):
    """A matrix in compressed rows: where each row starts, and the columns of its entries."""

    start: np.ndarray
    column: np.ndarray


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) of a x b for matrices of ones, by row and column."""
    row = np.repeat(np.arange(len(a.start) - 1), np.diff(a.start))
    size = np.diff(b.start)[a.column]
    ends = np.cumsum(size)
    at = np.repeat(b.start[a.column] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
    row, column = np.repeat(row, size), b.column[at]
    new = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    if not ((row[1:] > row[:-1]) | (column[1:] >= column[:-1])).all():
        order = np.lexsort((column, row))
        row, column = row[order], column[order]
        new = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    first = np.flatnonzero(np.r_[True, new][:len(row)])
    return row[first], column[first], np.diff(np.r_[first, len(row)])


def product_entries(a: Rows, b: Rows) -> np.ndarray:
    """How many products each row of a x b adds up, without multiplying."""
    total = np.r_[0, np.cumsum(np.diff(b.start)[a.column])]
    return total[a.start[1:]] - total[a.start[:-1]]


class Pairs(NamedTuple):
    """Numbers pairs of ids in as few bytes as both vocabularies allow."""

    size_a: int
    size_b: int

    @property
    def kind(self) -> np.dtype:
        return np.dtype(np.uint32 if self.size_a * self.size_b <= 1 << 32 else np.int64)

    def number(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * self.size_b + b).astype(self.kind)

    def read(self, links: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all rows, and where each row's begin and end."""
        ends = np.cumsum(pc.binary_length(links).to_numpy(), dtype=np.int64)
        return np.frombuffer(b"".join(links.to_pylist()), dtype=self.kind).astype(np.int64), np.r_[0, ends] // self.kind.itemsize


class Aligned(NamedTuple):
    """How both tokenizers write one text; ``links`` are pairs of ids, numbered as ``Pairs`` does."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_shared: int = 0
    groups: bytes = b""
    links: bytes = b""


def _byte_tokens(definition: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary whose ids rise in the order of its merges."""
    model, letters = json.loads(definition), _byte_letters()
    special = {token["content"] for token in model["added_tokens"]}
    vocabulary = {token: i for token, i in model["model"]["vocab"].items() if token not in special}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids don't follow the order of merges")
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}


class Aligner:
    """Aligns texts; ``a`` defines a byte-level tokenizer, ``b`` is a model of pieces with byte fallback."""

    def __init__(self, a: str, b: bytes):
        self.definition, tokens = a, _byte_tokens(a)
        self.a = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=tokens, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=b)
        self.bytes_a = {i: token for token, i in tokens.items()}
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.pairs = Pairs(max(tokens.values()) + 1, len(self.bytes_b))
        # Ids as text: within a group of A, at its end, within a group of B, at its end.
        self.said = [f"{i}{mark}".encode() for size, marks in zip(self.pairs, (",|", ",;"), strict=True)
                     for mark in marks for i in range(size)]

    def _ids_a(self, text: str) -> list[int]:
        # The fast way runs out of stack on some hundred thousand blanks in a row.
        if len(text) > _MANY_BLANKS and re.search(rf"(?<!\s)\s{{{_MANY_BLANKS}}}", text):
            slow = Tokenizer.from_str(self.definition)
            slow.encode_special_tokens = True
            return slow.encode(text, add_special_tokens=False).ids
        return self.a.encode_ordinary(text)

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """Each text as both write it; without tokens if it is empty or one of them doesn't give its bytes back."""
        ids_a, ids_b, size_a, size_b, ends, at = [], [], [], [], [0], []
        for text, b in zip(texts, self.b.encode([text or "" for text in texts], num_threads=1), strict=True):
            a = self._ids_a(" " + text) if text else []
            said_a, said_b = list(map(self.bytes_a.__getitem__, a)), list(map(self.bytes_b.__getitem__, b))
            at.append(len(ends) - 1)
            if text and b"".join(said_a) == b" " + text.encode() == b"".join(said_b):
                ids_a += a
                ids_b += b
                size_a += map(len, said_a)
                size_b += map(len, said_b)
                ends.append(ends[-1] + sum(size_a[len(size_a) - len(a):]))
            else:
                at[-1] = -1
        arrays = (np.array(x, dtype=np.int64) for x in (ids_a, ids_b, size_a, size_b, ends))
        found = self._aligned(*arrays) if ids_a else []
        return [found[i] if i >= 0 else Aligned() for i in at]

    def _aligned(self, ids_a: np.ndarray, ids_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
                 ends: np.ndarray) -> list[Aligned]:
        """The texts that end at ``ends``, one after the other."""
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        groups = np.intersect1d(end_a, end_b, assume_unique=True)
        last_a, last_b = np.searchsorted(end_a, groups) + 1, np.searchsorted(end_b, groups) + 1

        rows, links = [], []
        cuts = np.flatnonzero(np.diff(groups // _TOGETHER, append=-1))
        for (a, a_end), (b, b_end) in zip(pairwise([0, *last_a[cuts]]), pairwise([0, *last_b[cuts]]), strict=True):
            # Each token of A covers consecutive bytes; each byte has one token of B.
            bytes_of_a = np.r_[0, np.cumsum(size_a[a:a_end])]
            n = np.arange(bytes_of_a[-1] + 1)
            i, j, _ = product(Rows(bytes_of_a, n[:-1]), Rows(n, np.repeat(np.arange(b_end - b), size_b[b:b_end])))
            rows.append(i + a)
            links.append(self.pairs.number(ids_a[a:a_end][i], ids_b[b:b_end][j]))
        rows, links = np.concatenate(rows), np.concatenate(links)

        group_a, group_b = np.searchsorted(groups, end_a), np.searchsorted(groups, end_b)
        in_group = Rows(np.arange(len(ids_a) + 1), group_a)
        shared = np.r_[0, np.cumsum(product_entries(in_group, Rows(np.r_[0, last_b], np.arange(len(ids_b)))))]
        # In writing, the tokens of A in a group come before those of B.
        said = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        said[np.arange(len(ids_a)) + np.r_[0, last_b][group_a]] = ids_a + self.pairs.size_a * np.isin(end_a, groups)
        said[np.arange(len(ids_b)) + last_a[group_b]] = (
            2 * self.pairs.size_a + ids_b + self.pairs.size_b * np.isin(end_b, groups))

        at_a, at_b, at_group = (np.searchsorted(e, ends, side="right") for e in (end_a, end_b, groups))
        at_link, said = np.searchsorted(rows, at_a), said.tolist()
        counts = zip(*(np.diff(x).tolist() for x in (at_a, at_b, at_group, shared[at_a])), strict=True)
        return [Aligned(*n, b"".join(map(self.said.__getitem__, said[first:end]))[:-1], links[link:link_end].tobytes())
                for n, (first, end), (link, link_end) in zip(
                    counts, pairwise((at_a + at_b).tolist()), pairwise(at_link.tolist()), strict=True)]


@lru_cache(maxsize=1)
def _aligner(a: str, b: bytes) -> Aligner:
    """One aligner per worker, kept from task to task."""
    return Aligner(a, b)


_COUNTS = ["n_a", "n_b", "n_groups", "n_shared"]


def aligned_texts(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, n_shared, groups_sha256, links) of a table (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a, b)
        for batch in batches:
            texts = batch.column(2)
            ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // _TOGETHER
            for first, end in pairwise([0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(batch)]):
                counts, digests, links = [], [], []
                for *n, groups, linked in aligner.align(texts[first:end].to_pylist()):
                    counts.append(n)
                    digests.append(hashlib.sha256(groups).hexdigest() if groups else "")
                    links.append(linked)
                part = batch.slice(first, end - first)
                counts = np.array(counts, dtype=np.int64).reshape(-1, 4)
                yield pa.record_batch({
                    "row": part.column(0), "doc_id": part.column(1),
                    **{name: pa.array(counts[:, i]) for i, name in enumerate(_COUNTS)}, "groups_sha256": pa.array(digests, pa.string()),
                    "links": pa.array(links, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"row bigint, doc_id {kind}, {', '.join(f'{c} bigint' for c in _COUNTS)}, groups_sha256 string, links binary")


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts, since the links of a text take several times its size in memory."""
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield batch.slice(at, 256)


def pair_counts(aligned: DataFrame, pairs: Pairs) -> DataFrame:
    """(pair, n, best): how many links each pair of ids has, and whether no other pair with its B id has more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            pair, n = np.unique(pairs.read(batch.column(0))[0], return_counts=True)
            yield pa.record_batch({"pair": pa.array(pair), "n": pa.array(n)})

    same = Window.partitionBy(F.col("pair") % pairs.size_b)
    return (aligned.select("links").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
            .withColumn("best", F.max("n").over(same) == F.col("n")))


def token_alignment(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text",
                    frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """One row per row of ``docs``: how the tokens of two tokenizers cover its text.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups, ``n_links`` the pairs
    of tokens that overlap and ``n_shared`` those that share a group.  ``count_sum``
    adds up how many links each link's two ids have in all documents; ``n_best`` are
    the links whose count is the highest of their B id.  ``groups_sha256`` is the
    digest of all ids by group.

    A text is read with a blank before it.  Null and empty texts have no tokens,
    nor has a text that either tokenizer changes; their counts are 0 and their
    digest is empty.  Special tokens inside a text are plain text.  Repeated rows
    each count and each get a row, texts of any length are read as a whole, other
    columns are ignored, and an empty table gives an empty result.
    """
    with open(path_a, encoding="utf-8") as file:
        a = file.read()
    with open(path_b, "rb") as file:
        b = file.read()
    pairs = Aligner(a, b).pairs
    aligned = materialized(
        aligned_texts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), a, b), "aligned-texts")
    counts = materialized(pair_counts(aligned, pairs), "pair-counts")
    complete = counts.count() <= frequent_pairs
    top = (counts if complete else counts.orderBy(F.desc("n"), "pair").limit(frequent_pairs)).toArrow().sort_by("pair")
    pair, n, best = (top[c].to_numpy() for c in ("pair", "n", "best"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, offsets = pairs.read(batch.column(1))
            at = np.searchsorted(pair, links)
            known = np.append(pair, -1)[at] == links
            sums = [np.r_[0, np.cumsum(x, dtype=np.int64)] for x in (
                *(np.where(known, np.append(of_pair, 0)[at], 0) for of_pair in (n, best)), ~known)]
            count_sum, n_best, rare = (s[offsets] for s in sums)
            yield pa.record_batch({
                "row": batch.column(0), "n_links": pa.array(np.diff(offsets).astype(np.int64)),
                "n_best": pa.array(np.diff(n_best)), "count_sum": pa.array(np.diff(count_sum)),
                "rare": pa.ListArray.from_arrays(rare.astype(np.int32), pa.array(links[~known]))})

    result = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared"]
    carried = ["doc_id", *_COUNTS, "groups_sha256"]
    scored = _beside(aligned, run, carried)
    if complete:
        return scored.select(result)
    scored = materialized(scored, "scored-texts")
    rest = (scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("times"))
            .join(counts, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("more_sum"),
                                                     F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best")))
    none = F.lit(0)
    return (scored.join(rest, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", none))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", none)).select(result))


def _beside(aligned: DataFrame, run, carried: list[str]) -> DataFrame:
    """What ``run`` makes of (row, links), with the columns ``carried`` of the same rows."""
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            for made in run(iter([batch.select(["row", "links"])])):
                yield pa.record_batch([*made.columns, *(batch.column(c) for c in carried)], names=[*made.schema.names, *carried])

    kinds = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in carried)
    return aligned.mapInArrow(both, f"row bigint, n_links bigint, n_best bigint, count_sum bigint, rare array<bigint>, {kinds}")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level tokenizer and one of sentence pieces write each document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return token_alignment(spark.read.parquet(f"{folder}/documents.parquet"),
                           os.path.join(tokenizers, TOKENIZER_A), os.path.join(tokenizers, TOKENIZER_B))
