"""Close fingerprints against a comparison of all pairs, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from corate.llm import fingerprints

BASE = " ".join(f"w{i}" for i in range(400))


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1 if words else 0)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def classes(names, codes, most):
    label = dict(zip(names, names, strict=True))
    for _ in names:
        for a, x in zip(names, codes, strict=True):
            for b, y in zip(names, codes, strict=True):
                if (x ^ y).bit_count() <= most:
                    label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("group_rows", [4096, 256])
def test_close_codes_match_all_pairs(spark, group_rows):
    rng = np.random.default_rng(3)
    far = rng.integers(0, 1 << 63, 60, dtype=np.uint64) * np.uint64(2)
    near = far[:40] ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64))
    codes = np.unique(np.concatenate([far, near, near ^ np.uint64(1 << 63), np.arange(600, dtype=np.uint64)]))
    table = spark.createDataFrame([(int(c.view(np.int64)), i) for i, c in enumerate(codes)], "code bigint, name bigint")
    got = {(min(r), max(r)) for r in fingerprints.close_codes(table, 2, group_rows).collect()}
    close = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    assert got == {(i, j) for i, j in zip(*np.nonzero(close), strict=True) if i < j}


def test_fingerprint_classes(spark):
    texts = [None, "", " \n\x0b", "a", "A", "a b", "a b c", "a b c d", BASE, BASE.upper(), BASE + " x", "y " + BASE,
             BASE.replace("w7 ", ""), " ".join(BASE.split()[::-1]), "word " * 50_000, BASE]
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)],
                                  "doc_id bigint, text string, code string, n int").repartition(3)
    codes = [slow_fingerprint(t) for t in texts[:-2]]
    codes += [slow_fingerprint("word word word"), codes[8]]
    want = classes(range(len(texts)), codes, 2)
    assert sorted(map(tuple, fingerprints.fingerprint_classes(table).collect())) == [
        (i, f"{codes[i]:016x}", want[i]) for i in range(len(texts))]


def test_missing_and_repeated_ids(spark):
    rows = [(None, BASE), (None, None), (5, BASE), (5, "other words here"), (9, "other words here"), (9, "other words here")]
    got = fingerprints.fingerprint_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (5, 5), (5, 5), (9, 5), (9, 5)]
    assert fingerprints.fingerprint_classes(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
