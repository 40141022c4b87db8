"""Token ids of whole texts, encoding each distinct word once.

For tokenizers that drop white space no token spans a blank, so a text's ids are
those of its blank-separated words in order.  Words are kept in a bounded cache.

Byte-level BPE vocabularies with word ends also get a short way for plain words:
the word's bytes and one end byte, merged by token rank, which is what the
tokenizer's own merges come to.  Anything else goes through the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

CACHED_WORDS = 400_000
#: Stands for the word end; no byte of UTF-8 has this value.
_END = b"\xff"
#: Letters whose lower case is one character and that no normalization changes, then marks.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _word_merges(definition: dict) -> tiktoken.Encoding | None:
    """Merge ranks over bytes with an end byte, if the vocabulary is of that kind."""
    model, steps = definition["model"], json.dumps(definition.get("normalizer"))
    if (model.get("type"), model.get("end_of_word_suffix")) != ("BPE", "</w>") or '"Lowercase"' not in steps:
        return None
    letters, ranks = _byte_letters(), {}
    special = {t["content"] for t in definition["added_tokens"]}
    for token, i in model["vocab"].items():
        if token not in special:
            ends = token.endswith("</w>")
            ranks[bytes(letters[c] for c in token.removesuffix("</w>")) + _END * ends] = i
    return tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """Word -> its ids as little-endian unsigned 32-bit integers, made when first asked for."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        merges = _word_merges(json.loads(definition))
        self.merge = merges and merges._core_bpe.encode_single_piece
        self.marks: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        plain = self.merge and _PLAIN(word)
        if plain:
            letters, marks = plain.groups()
            out = array("I", self.merge(letters.lower().encode() + _END)).tobytes()
            if marks:
                if marks not in self.marks:
                    self.marks[marks] = array("I", self.merge(marks.encode() + _END)).tobytes()
                out += self.marks[marks]
        else:
            out = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.marks.clear()
        self[word] = out
        return out

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
