"""Text operators against brute force on small, invented rows."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from corate.llm import contamination, languages, licenses, near_duplicates, packing, quality, token_counts, toxicity

DOCS = "doc_id bigint, text string, score string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BASE = " ".join(f"w{i}" for i in range(60))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).repartition(3)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_near_duplicates_match_all_pairs(spark):
    texts = [None, "", " \n", "a b", "A B", "a b c", BASE, BASE, BASE + " x", BASE + " x y", "other " + BASE[:40], BASE.upper(),
             *(BASE.replace(f"w{i} ", "") for i in range(5, 50, 5)), "word " * 30_000]
    rows = near_duplicates.near_duplicate_classes(docs(spark, texts)).collect()
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w)} if 0 < len(w) < 4 else set(zip(w, w[1:], w[2:], w[3:], strict=False)))
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}
    assert near_duplicates.near_duplicate_classes(docs(spark, ["a"]).limit(0)).count() == 0


def test_near_duplicates_in_a_crowd(spark):
    """Made-up texts share a long passage, and ten pairs of them a little more, just enough to be linked."""
    rng, passage = np.random.default_rng(5), [f"t{i}" for i in range(200)]

    def own(n):
        return [f"u{x}" for x in rng.integers(0, 1 << 40, n)]

    texts = [" ".join(passage + own(31)) for _ in range(1000)]
    for _ in range(10):
        shared = own(9)
        texts += [" ".join(passage + shared + own(22)) for _ in range(2)]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(docs(spark, texts)).collect()}
    assert found == {i: i - i % 2 if i >= 1000 else i for i in range(len(texts))}


def test_contamination_matches_every_window(spark):
    # No-break and ideographic blanks are part of words here, or words of their own.
    wide = [f"a\u00a0b{i} \u3000" for i in range(9)]
    items = [(1, BASE[:80]), (2, "Short item here"), (3, None), (4, "--"), (5, BASE[40:150]), (5, BASE[40:150]),
             (6, " ".join(wide)), (7, "\u00a0 \u3000")]
    texts = [None, "", BASE, "a short, ITEM here b", "x " + BASE[30:100] + " y", BASE[:30], "short item", "w3 " * 40,
             " ".join(wide), " ".join(wide[:6]) + " x", " ".join(wide[:6]).replace("\u00a0", " "), f"z {BASE} " * 300, BASE]
    found = contamination.with_verdict(contamination.contamination(
        docs(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")))
    for r in found.collect():
        w, hit, ids = words(texts[r.doc_id]), set(), set()
        for i, t in items:
            own = words(t)
            n = min(13, len(own))
            for a in range(len(own) - n + 1 if own else 0):
                for b in range(len(w) - n + 1):
                    if w[b:b + n] == own[a:a + n]:
                        hit |= set(range(b, b + n))
                        ids.add(i)
        assert (r.n_words, r.n_hit, set(r.item_ids), r.contaminated) == (
            len(w), len(hit), ids, bool(hit) and 20 * len(hit) >= len(w)), texts[r.doc_id]


def test_packing_covers_each_token_once(spark):
    path = vocabulary(packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "It's 12 ünïcode—words, naïve!", "é İSTANBUL <|endoftext|> a\x1cb", BASE * 60, BASE, BASE, *["tail"] * 40]
    rows = packing.pack_documents(docs(spark, texts), path).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert zlib.crc32(ids[r.start:at].tobytes()) == r.ids_crc32
        assert at == len(ids)
    for s in {r.sequence_id for r in rows}:
        offset = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == offset
            offset += r.length
        assert offset <= packing.SEQUENCE_TOKENS


def test_token_counts_equal_the_unigram_tokenizer(spark):
    pieces = token_counts.unigram_vocabulary(vocabulary(token_counts.VOCABULARY))
    exact = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    exact.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    texts = [None, "", " \t", "Hello, world " * 500, "a▁b ▁▁x c▁", "😀😁 中文 a\x1cb", "ༀx ༀༀ", "<0x0A> <unk>", "aaaaaaaaaab"]
    for r in token_counts.count_tokens(docs(spark, texts), pieces).collect():
        assert r.n_tokens == len(exact.encode(texts[r.doc_id] or "", add_special_tokens=False).ids), texts[r.doc_id]


def test_license_phrases_and_notices(spark):
    texts = [None, "", "cc by cc by cc-by", "ccc by cc bye", "All Rights  Reserved. x CC BY é General public license",
             "released by us under the MIT license\nand more", "rights reserved all", "-- \n"]
    rows = {r.doc_id: r for r in licenses.license_notices(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        at = [k for p in licenses.PHRASES for k in range(len(w)) if w[k:k + len(p.split())] == p.split()]
        assert (rows[i].n_words, rows[i].n_base, rows[i].first_word, rows[i].last_word) == (
            len(w), len(at), min(at, default=None), max(at, default=None))
    assert rows[4].base_labels == "cc-by,gpl,reserved"
    assert (rows[5].base_labels, rows[5].labels, rows[5].score) == ("", "mit", 1.0)


def license_labels(spark, texts):
    return [r.labels for r in sorted(licenses.license_notices(docs(spark, texts)).collect())]


def test_a_notice_needs_the_name_of_its_license(spark):
    assert license_labels(spark, [
        "Released under the GNU General Public License", "Licensed under CC BY 4.0",
        "Licensed under the GNU General Public License, version 2"]) == ["gpl", "cc-by", "gpl"]


def test_every_notice_of_a_line_counts(spark):
    assert license_labels(spark, [
        "Licensed under the Apache License, Version 2.0. Released under the MIT License.",
        "Licensed under CC BY-NC 4.0. Licensed under CC BY-SA 4.0."]) == ["apache-2.0,mit", "cc-by,cc-by-nc,cc-by-sa"]


def test_notices_over_several_lines(spark):
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\n"
           "License, v. 2.0. If a copy of the MPL was not distributed with this file")
    far = " ".join(f"{w} {BASE}" for w in "released under the mit license".split())
    assert license_labels(spark, [bsd, mpl, *(f"{BASE[:n]} {bsd}\n{mpl}" for n in range(0, 160, 20)), far]) == [
        "bsd", "mpl-2.0", *["bsd,mpl-2.0"] * 8, ""]


def test_notices_match_every_run_of_words(spark):
    """Texts of random notice words, in which many notices nearly match; one notice is the caller's own."""
    rng = np.random.default_rng(5)
    listed = [*licenses.NOTICES, ("own", "free of any charge to use", "free charge")]
    notices = licenses.notice_words(listed)
    every = [w for _, ws, _ in notices for w in ws] + ["x"] * 40
    texts = []
    for _ in range(300):
        own = notices[rng.integers(len(notices))][1]
        w = [x for x in own if rng.random() < 0.9]
        for x in rng.choice(every, rng.integers(0, 2 * len(own))):
            w.insert(rng.integers(len(w) + 1), x)
        texts.append(" ".join(["x"] * int(rng.integers(0, 90)) + w))
    texts += [texts[0], None, " ".join(texts)]
    want = []
    for text in texts:
        w = words(text)
        found = {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in f" {text} "}
        score = float(bool(found))
        for label, ws, name in notices:
            runs = [set(w[k:k + licenses.SPREAD * len(ws)]) for k in range(len(w))]
            share = max((len(r & set(ws)) for r in runs if r >= set(name)), default=0) / len(set(ws))
            if share >= licenses.MIN_SHARE:
                found, score = found | {label}, max(score, share)
        want.append((",".join(sorted(found)), round(score, 9)))
    got = licenses.license_notices(docs(spark, texts), notices=listed)
    assert [(r.labels, round(r.score, 9)) for r in sorted(got.collect())] == want
    assert 50 < sum(bool(labels) for labels, _ in want) < 290
    assert licenses.license_notices(docs(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize(("module", "column", "marks"), [(quality, "quality", "## $$ !!"), (toxicity, "toxic", "grumblefuss")])
def test_classifiers_on_held_out_rows(spark, module, column, marks):
    """The marked word is invented for the test; every third text has it."""
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(BASE.split(), 40)) + (f" {marks} w1 {marks}" if i % 3 == 0 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], f"doc_id bigint, {column} int")
    table = docs(spark, [*texts, None, ""])
    model = module.fit(table, labels)
    if module is quality:
        from pyspark.sql import functions as F
        scored = table.select("doc_id", quality.scorer(model)(F.col("text")).alias("score"))
    else:
        scored = toxicity.with_toxicity(table, model)
    score = {r.doc_id: r.score for r in scored.collect()}
    assert len(score) == 602 and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600)]) > 0.95


def test_gradients_of_the_network():
    rng = np.random.default_rng(1)
    net = toxicity.Network()
    net.weights["attend"] += 0.3
    x, real, _ = toxicity._laid([rng.standard_normal((n, 3)).astype(np.float32) for n in (5, 32, 1)])
    error = np.array([0.5, -1.0, 0.7], dtype=np.float32)
    grad = net.gradients(error, net.forward(x, real)[1])
    for name, w in net.weights.items():
        at = tuple(rng.integers(0, n) for n in w.shape)
        old, out = w[at], []
        for step in (1e-2, -1e-2):
            w[at] = old + step
            out.append(float(net.forward(x, real)[0] @ error))
        w[at] = old
        assert abs((out[0] - out[1]) / 2e-2 - grad[name][at]) < 2e-2, name


def test_languages(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"), ("x", None)],
                                  "text string, lang string")
    from pyspark.sql import functions as F
    find = languages.identifier(languages.profiles(known))
    texts = ["the dog", "DIE KATZE und", None, "", "12 — !!", "the dog " * 20_000]
    rows = docs(spark, texts).select("doc_id", find(F.col("text")).alias("r")).collect()
    assert [r.r.lang_pred for r in sorted(rows)] == ["en", "de", "und", "und", "und", "en"]


def test_unlearned_languages_score_low(spark):
    from pyspark.sql import functions as F
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")], "text string, lang string")
    find = languages.identifier(languages.profiles(known))
    texts = ["the cat", "кошка и собака", "猫和狗", "η γάτα και ο σκύλος"]
    scores = [r.s for r in sorted(docs(spark, texts).select("doc_id", find(F.col("text"))["score"].alias("s")).collect())]
    assert scores[0] >= languages.LEAST_SCORE > max(scores[1:])
