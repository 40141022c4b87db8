"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character of a word; dynamic programming carries the best score and the number of
pieces behind it.  Ties fall as in the unigram tokenizer of the ``tokenizers``
library: the longest of equally good last pieces wins.  A character without a
piece of its own costs the lowest score less ``UNKNOWN_PENALTY`` and counts as its
UTF-8 bytes.  Pieces never span white space, so each distinct word is counted
once and kept in a bounded cache.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000
_MARK = "▁"
_PARTS = re.compile(f"{_MARK}[^{_MARK}]*").findall
#: str.split() also splits at these, which are not white space.
_SEPARATORS = re.compile("[\x1c-\x1f]").search
_WORDS = re.compile("[^\t-\r \x85\xa0  -     　]+").findall


def unigram_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file, most frequent first, with log probabilities by Zipf's law.

    Files of merge-based models hold ranks, not probabilities; Zipf's law turns the one into the other.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), -math.log(i + 2.7)) for i in range(model.get_piece_size())]


class Counts(dict):
    """Word -> number of tokens, computed when first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def _part(self, text: str) -> int:
        if not self.single.issuperset(text):
            return self._part_with_unknown(text)
        # Some piece ends at every character, and they come in order.
        score, count = [0.0], [0]
        for end, (length, worth) in self.pieces.iter(text):
            total = score[end + 1 - length] + worth
            if end + 1 == len(score):
                score.append(total)
                count.append(count[end + 1 - length] + 1)
            elif total > score[-1]:
                score[-1], count[-1] = total, count[end + 1 - length] + 1
        return count[-1]

    def _part_with_unknown(self, text: str) -> int:
        score, count = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        done, single = 0, True

        def close(upto: int) -> None:
            """Characters up to here that end no piece, or only longer ones, may be unknown."""
            nonlocal done, single
            while done < upto:
                if not single:
                    other = score[done - 1] + self.unknown
                    if count[done] == 0 or other > score[done]:
                        score[done], count[done] = other, count[done - 1] + len(text[done - 1].encode())
                done, single = done + 1, False

        for end, (length, worth) in self.pieces.iter(text):
            close(end + 1)
            start = end + 1 - length
            total = score[start] + worth
            if count[end + 1] == 0 or total > score[end + 1]:
                score[end + 1], count[end + 1] = total, count[start] + 1
            single = single or length == 1
        close(len(text) + 1)
        return count[len(text)]

    def __missing__(self, word: str) -> int:
        marked = word if word.startswith(_MARK) else _MARK + word
        n = sum(map(self._part, _PARTS(marked))) if _MARK in word else self._part(marked)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n
        return n

    def of(self, text: str) -> tuple[int, int]:
        """(words, tokens) of a text."""
        split = _WORDS(text) if _SEPARATORS(text) else text.split()
        return len(split), sum(map(self.__getitem__, split))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) per row; null, empty and blank texts have none of either."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(vocabulary)
        for batch in batches:
            found = [counts.of(text.as_py() or "") for text in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array([w for w, _ in found], pa.int64()),
                                   "n_tokens": pa.array([t for _, t in found], pa.int64())})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document."""
    vocabulary = unigram_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
