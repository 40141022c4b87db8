"""License notices in documents: fixed phrases, and notices that are mostly there.

Phrases are counted wherever their words stand next to each other.  Notices are
found by an exact set-similarity join between the words of all documents and
``NOTICES``.  A notice of n words matches wherever 2 n words in a row, on however
many lines, have at least ``MIN_SHARE`` of its distinct words, among them those
that name the license.  The same words can match several notices.

The words of the notices are put into one order, the rarest in the documents
first.  Words that match a notice of t distinct words have one of the first
t - need + 1 of them (prefix filter).  So a text is cut into overlapping blocks,
long enough to hold every run of words whole, and only blocks with a rare notice
word are compared.  A block is left out if it has too few notice words (length
filter), or too few from the first shared one on (positional filter).  That word
also stands for the pair, so each block and notice are compared once.  Everything
is column expressions and joins.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.session import materialized

MIN_SHARE = 0.8
#: Phrase and label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Label, wording, and words that name the license, of common short notices.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "sa"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3", "general public 3"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2"),
]
#: Words in a row that are searched for a notice, per word of it.
SPREAD = 2
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spaced(text: Column) -> Column:
    """Each word with a blank of its own on both sides, so that neighbouring matches share none."""
    plain = F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), _GAP, "  "))
    return F.when(plain == "", "").otherwise(F.concat(F.lit(" "), plain, F.lit(" ")))


def _n_words(spaced: Column) -> Column:
    return F.floor((F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("bigint")


def _as_spaced(phrase: str) -> str:
    return "".join(f" {w} " for w in phrase.split())


def _phrase_columns(spaced: str) -> dict[str, Column]:
    """n_base, first_word, last_word and the array base_labels."""
    s, count, first, last, labels = F.col(spaced), F.lit(0), [], [], []
    for phrase, label in PHRASES.items():
        p = _as_spaced(phrase)
        there = F.contains(s, F.lit(p))
        left = F.octet_length(s) - F.octet_length(F.replace(s, F.lit(p), F.lit("")))
        count = count + F.when(there, (left / len(p)).cast("bigint")).otherwise(0)
        before = F.substring_index(s, p, 1)
        after = F.substring_index(s, p, -1)
        first.append(F.when(there, _n_words(before)))
        last.append(F.when(there, _n_words(s) - _n_words(after) - len(phrase.split())))
        labels.append(F.when(there, label))
    return {"n_base": count.cast("bigint"), "first_word": F.least(*first), "last_word": F.greatest(*last),
            "base_labels": F.array_compact(F.array(*labels))}


def notice_words(notices: list[tuple[str, str, str]]) -> list[tuple[str, list[str], list[str]]]:
    """Label, words and name of each notice."""
    return [(label, re.sub(_GAP, " ", text.lower()).split(), name.split()) for label, text, name in notices]


def _notices(docs: DataFrame, text_col: str, notices: list) -> tuple[DataFrame, list[str], list[str], int]:
    """(word, label, words, name, need, width) per notice and prefix word; all prefix words; all words; the largest width.

    Words are in the global order; counting them takes one pass over the documents.
    """
    vocabulary = sorted({w for _, ws, _ in notices for w in ws})
    own = F.array_intersect(F.split(_spaced(F.col(text_col)), " +"), F.array(*map(F.lit, vocabulary)))
    n = dict(docs.select(F.explode(own).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect())
    vocabulary.sort(key=lambda w: (n.get(w, 0), w))
    rows, prefix = [], set()
    for label, ws, name in notices:
        ordered = sorted(set(ws), key=vocabulary.index)
        need = math.ceil(MIN_SHARE * len(ordered))
        for word in ordered[:len(ordered) - need + 1]:
            prefix.add(word)
            rows.append(F.struct(F.lit(word).alias("word"), F.lit(label).alias("label"),
                                 F.array(*map(F.lit, ordered)).alias("words"),
                                 F.array(*map(F.lit, name)).cast("array<string>").alias("name"),
                                 F.lit(need).alias("need"), F.lit(SPREAD * len(ws)).alias("width")))
    table = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
    return table, sorted(prefix), vocabulary, SPREAD * max(len(ws) for _, ws, _ in notices)


def _most_in_a_row(step: int) -> Column:
    """The most words of a notice that ``width`` words in a row have, beginning in the first ``step`` of a block."""
    def common(at: Column) -> Column:
        run = F.slice("block", at, F.col("width"))
        return F.when(F.size(F.array_except("name", run)) == 0, F.size(F.array_intersect("words", run))).otherwise(0)

    return F.array_max(F.transform(F.sequence(F.lit(1), F.least(F.size("block"), F.lit(step))), common))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lower-cased.  ``n_base`` counts places of phrases; ``first_word`` and
    ``last_word`` are the smallest and largest word position of one, null without
    any.  ``labels`` adds the labels of notices to those of phrases.  ``score`` is
    1 if a phrase occurs, else the largest share of a matching notice's words, 0
    without one.  A null text counts as empty.  Repeated rows and ids get a row
    each, an empty table gives none, and other columns of ``docs`` are ignored.
    Texts of any length are searched whole.  ``notices`` are (label, wording,
    words of it that name the license), at least one.
    """
    table, prefix, vocabulary, step = _notices(docs, text_col, notice_words(notices))
    rare = F.array(*map(F.lit, prefix))
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.when(F.col("spaced").rlike(" (" + "|".join(prefix) + ") "), F.split(F.trim("spaced"), " +"))
    blocks = F.when(F.col("words").isNotNull(), F.filter(
        F.transform(F.sequence(F.lit(1), F.size("words"), F.lit(step)), lambda at: F.slice("words", at, 2 * step)),
        lambda block: F.arrays_overlap(block, rare)))
    found = materialized(
        docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), _spaced(text).alias("spaced"))
        .select("doc_id", "row", _n_words(F.col("spaced")).alias("n_words"), words.alias("words"),
                *[c.alias(k) for k, c in _phrase_columns("spaced").items()])
        .withColumn("blocks", blocks).drop("words"), "license-phrases")

    shared = F.array_intersect("words", "own")
    matches = (found.select("row", F.explode("blocks").alias("block"))
               .withColumn("own", F.array_intersect(F.array(*map(F.lit, vocabulary)), "block"))
               .select("row", "block", "own", F.posexplode("own").alias("at", "word"))
               .join(F.broadcast(table), "word")
               .where((F.size("own") - F.col("at") >= F.col("need")) & (F.size(shared) >= F.col("need"))
                      & (F.get(shared, F.lit(0)) == F.col("word")) & (F.size(F.array_except("name", "own")) == 0))
               .withColumn("most", _most_in_a_row(step)).where("most >= need")
               .groupBy("row").agg(F.collect_set("label").alias("more"), F.max(F.col("most") / F.size("words")).alias("share")))
    every = F.array_distinct(F.concat("base_labels", F.coalesce("more", F.array().cast("array<string>"))))
    return found.join(matches, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.sort_array("base_labels"), ",").alias("base_labels"), F.array_join(F.sort_array(every), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
