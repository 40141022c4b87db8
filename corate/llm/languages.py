"""Language of a text by rank-order n-gram profiles.

Each language's profile lists its most frequent n-grams of one to three bytes,
in order.  A text's own list is compared with every profile: an n-gram counts by
how many places it is out of place, one that the profile lacks by the length of
the profile.  The language with the smallest sum is the answer.

Profiles are counted over all training rows.  n-grams are hashed into
``BUCKETS`` slots, so each task counts in one small array per language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.llm.labelled import in_fold

BUCKETS = 1 << 18
PROFILE = 400
UNKNOWN = "und"
#: Texts with a lower score are in none of the known languages.  Of 3,358 texts held out from
#: profiles of English, French, German and Spanish the lowest scored 0.39, a sentence in Italian 0.32.
LEAST_SCORE = 0.35
#: n-grams gathered before they are counted together.
_CHUNK = 1 << 20

_LETTERS = np.array([b if b >= 128 or 97 <= b < 123 else 32 for b in range(256)], dtype=np.uint32)


def ngrams(text: str) -> np.ndarray:
    """Slots of all n-grams of one to three bytes; anything but letters reads as one blank."""
    codes = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
    pairs = codes[:-1] << np.uint32(8) | codes[1:]
    found = np.concatenate((codes, pairs, pairs[:-1] << np.uint32(8) | codes[2:]))
    return (found * np.uint32(2654435761)) >> np.uint32(32 - 18)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def profiles(rows: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE) -> pd.DataFrame:
    """(lang, slot, place) of each language's ``size`` most frequent n-grams, ties to the smaller slot.

    Rows without a language or text are left out.  The result is as long as
    there are languages, not rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        waiting: dict[str, list] = {}
        size_of: dict[str, int] = {}

        def settle(lang: str) -> None:
            if waiting.get(lang):
                total[lang] = total.get(lang, 0) + np.bincount(np.concatenate(waiting[lang]), minlength=BUCKETS)
            waiting[lang], size_of[lang] = [], 0

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found = ngrams(text.as_py())
                waiting.setdefault(lang, []).append(found)
                size_of[lang] = size_of.get(lang, 0) + len(found)
                if size_of[lang] >= _CHUNK:
                    settle(lang)
        for lang in waiting:
            settle(lang)
            slots = np.flatnonzero(total[lang])
            yield pa.record_batch({"lang": pa.array([lang] * len(slots), pa.string()), "slot": pa.array(slots, pa.int64()),
                                   "n": pa.array(total[lang][slots], pa.int64())})

    counts = (rows.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
              .where("text IS NOT NULL AND lang IS NOT NULL").mapInArrow(count, "lang string, slot bigint, n bigint")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "slot")) - 1
    return counts.select("lang", "slot", place.alias("place")).where(F.col("place") < size).toPandas()


def identifier(known: pd.DataFrame) -> Callable[[Column], Column]:
    """Column function from text to a struct of lang_pred and score.

    ``score`` is 1 less the distance as a share of the largest one possible.
    Texts that are null or have no letter get ``und`` and 0; so does every text
    if there are no profiles.  Ties go to the alphabetically first language.
    """
    names = sorted(known["lang"].unique())
    slots = np.unique(known["slot"].to_numpy(np.int64))
    size = int(known["place"].max()) + 1 if len(known) else 0
    # Columns are the n-grams of any profile, the last one is everything else and in no profile.
    index = np.full(BUCKETS, len(slots), dtype=np.int64)
    index[slots] = np.arange(len(slots))
    places = np.full((len(names), len(slots) + 1), -1)
    places[known["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(np.int64),
           index[known["slot"].to_numpy(np.int64)]] = known["place"]

    @F.pandas_udf("lang_pred string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if not names or not has_letter(text):
                out.append((UNKNOWN, 0.0))
                continue
            found, n = np.unique(ngrams(text), return_counts=True)
            own = found[np.argsort(-n, kind="stable")[:size]]
            there = places[:, index[own]]
            apart = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(axis=1)
            first = int(apart.argmin())
            out.append((names[first], 1 - apart[first] / (size * len(own))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return best


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from the profiles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 3, 1)
    known = profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identifier(known)(F.col("text")).alias("best")).select(
        "doc_id", "held_out", "best.lang_pred", "best.score")
