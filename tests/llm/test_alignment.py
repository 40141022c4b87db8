"""Aligned tokens against walking over both token lists, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corate.llm import alignment

TEXTS = [
    None, "", " ", "a  b", " a", "a ", "\n\nx", "a \n b", "a \xa0b", "<s>x</s> <|endoftext|>", "ﬁ ①", "a▁b", "\x00a", "é́", "　a",
    " \t x\r\n  y", "x" * 3000, "=-" * 2000, "日本語のテキスト。 混ぜ", "😀 😁😀", "a\x1c b", "don't I'll", "<0x41> <unk>",
    "it's  12,000  %%%", "it's  12,000  %%%", "ab " * 150_000, " " * 100_001 + "x"]


def slow_alignment(texts, path_a, path_b):
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    rows = []
    for text in texts:
        whole = a.encode(" " + (text or ""), add_special_tokens=False)
        pieces = [b.id_to_piece(i) for i in b.encode(text or "")]
        size_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        said_b = b"".join(bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in zip(b.encode(text or ""), pieces, strict=True))
        if not text or said_b != b" " + text.encode():
            rows.append(None)
            continue
        # A token has one letter per byte.
        end_a, end_b = np.cumsum(list(map(len, whole.tokens))).tolist(), np.cumsum(size_b).tolist()
        i = j = 0
        links, groups = [], [[[], []]]
        ids_a, ids_b = whole.ids, b.encode(text)
        while i < len(end_a):
            links.append((ids_a[i], ids_b[j]))
            x, y = end_a[i], end_b[j]
            if x <= y:
                groups[-1][0].append(str(ids_a[i]))
                i += 1
            if y <= x:
                groups[-1][1].append(str(ids_b[j]))
                j += 1
            if x == y:
                groups.append([[], []])
        said = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups[:-1])
        rows.append((len(end_a), len(end_b), len(groups) - 1, links, hashlib.sha256(said.encode()).hexdigest(),
                     sum(len(x) * len(y) for x, y in groups)))
    counts = Counter(link for row in rows if row for link in row[3])
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return [(0, 0, 0, 0, 0, 0, "", 0) if row is None else (
        *row[:3], len(row[3]), sum(counts[link] == best[link[1]] for link in row[3]), sum(counts[link] for link in row[3]), *row[4:])
        for row in rows]


@pytest.mark.parametrize("frequent", [1 << 20, 20])
def test_alignment_of_odd_texts(spark, frequent):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (alignment.TOKENIZER_A, alignment.TOKENIZER_B)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, links string")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.token_alignment(table.repartition(3), *paths, frequent_pairs=frequent).collect()}
    for i, want in enumerate(slow_alignment(TEXTS, *paths)):
        assert got[i] == want, TEXTS[i] and TEXTS[i][:40]
    assert alignment.token_alignment(table.limit(0), *paths, frequent_pairs=frequent).count() == 0


def test_product_adds_up_shared_columns():
    rng = np.random.default_rng(4)
    a, b = (rng.random(shape) < 0.4 for shape in ((7, 9), (9, 5)))

    def rows(x):
        return alignment.Rows(np.r_[0, np.cumsum(x.sum(axis=1))], np.nonzero(x)[1])

    row, column, value = alignment.product(rows(a), rows(b))
    dense = np.zeros((7, 5), dtype=int)
    dense[row, column] = value
    assert (dense == a.astype(int) @ b.astype(int)).all()
    assert (alignment.product_entries(rows(a), rows(b)) == dense.sum(axis=1)).all()
