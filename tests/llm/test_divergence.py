"""Divergence of sources against plain counting, on made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corate.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ROWS = [
    ("en", "a", "The cat, the DOG and the cat"), ("en", "a", "the cat"), ("en", "b", "dog dog the É é"), ("en", "b", "É dog cat"),
    ("en", None, "É the zebra2zebra"), ("en", "c", None), ("en", "c", "12 --"), (None, "a", "une"), ("", "a", "une deux une"),
    ("", "b", "une"), ("de", "a", "nur einmal"), ("de", "b", ""), ("en", "d", "the " * 60_000 + "cat"), ("en", "a", "the cat"),
    *(("en", "e", f"tie{chr(97 + i)} tie{chr(98 + i)} tie{chr(99 + i)}") for i in range(9)),
]


def slow_divergence(rows, most):
    found, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        found[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        sources = {source: n for (of, source), n in found.items() if of == lang}

        def shares(n, kept=kept):
            return {t: 1 + 10**9 * (n[t] + 1) // (sum(n[t] for t in kept) + len(kept)) for t in kept}

        q, p = shares(sum(sources.values(), Counter())), {source: shares(n) for source, n in sources.items()}
        for a, n in sources.items():
            pairs = [(-sum((p[a][t] - p[b][t]) ** 2 // p[b][t] for t in kept), b.encode()) for b in sources if b != a]
            terms = [(-((p[a][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if n[t] and p[a][t] > q[t]]
            for part, found_items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out += [(lang, a, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found_items)]
    return sorted(out)


@pytest.mark.parametrize(("most", "digests"), [(200, None), (2, None), (2, 3)])
def test_divergence_matches_counting(spark, most, digests):
    """With few digests most terms share theirs with others."""
    table = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "lang string, source string, text string, n int, term string")
    digest = F.xxhash64 if digests is None else lambda term: F.xxhash64(term) % digests
    got = divergence.source_divergence(table.repartition(4), most_terms=most, digest=digest).collect()
    assert sorted(map(tuple, got)) == slow_divergence(ROWS, most)


def test_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
