"""Text quality by a support vector machine on naive Bayes features.

Every n-gram that occurs in a text, however often, is one feature.  It is scaled
by the log ratio of its frequencies in good and bad texts, and a linear model
with hinge loss is fitted on top by dual coordinate descent.

The log ratios are counted over at most ``labelled.LABELLED_ROWS`` texts.  The linear model is fitted
on at most ``FIT_ROWS`` of them, chosen by a hash of their id, and a further
``FIT_ROWS // 4`` turn its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm import words
from corate.llm.labelled import class_counts, in_fold, logistic, probability, with_labels

BUCKETS = 1 << 17
FIT_ROWS = 8000
ACCEPT_SCORE = 0.3
_EPOCHS = 12
_PENALTY = 1.0


def ngrams(text: str | None) -> np.ndarray:
    """Distinct slots of the text's n-grams: one to three bytes, and pairs of neighbouring words
    by whether they are equal."""
    data = (text or "").encode()
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    pairs = codes[:-1] << np.uint32(8) | codes[1:]
    tokens = words.hashes(data, words.NON_SPACE)
    same = tokens[1:] == tokens[:-1]
    runs = 1 + (same[1:] * 2 + same[:-1]) if len(same) > 1 else np.empty(0)
    found = np.concatenate((codes, pairs, pairs[:-1] << np.uint32(8) | codes[2:], runs.astype(np.uint32) << np.uint32(24)))
    slots = (found * np.uint32(2654435761)) >> np.uint32(32 - 17)
    seen = np.zeros(BUCKETS, dtype=bool)
    seen[slots] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class Model:
    """``weight`` per slot on unit-length features; slope and shift turn a margin into a probability."""

    ratio: np.ndarray
    weight: np.ndarray
    slope: float
    shift: float

    def margin(self, slots: np.ndarray) -> float:
        x = self.ratio[slots]
        return float(x @ self.weight[slots] / max(np.sqrt(x @ x), 1e-9))

    def score(self, text: str | None) -> float:
        return float(probability(self.slope * self.margin(ngrams(text)) + self.shift))


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """log of each slot's smoothed share among label 1 over that among label 0."""
    share = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0]).astype(np.float32)


def hinge_weights(texts: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Dual coordinate descent for the linear hinge loss; both classes weigh the same in total."""
    sign = np.where(labels == 1, 1.0, -1.0)
    cost = _PENALTY * len(labels) / 2 / np.where(labels == 1, max((labels == 1).sum(), 1), max((labels == 0).sum(), 1))
    rows = [(r := ratio[t]) / max(np.sqrt(r @ r), 1e-9) for t in texts]
    weight, dual = np.zeros(BUCKETS, dtype=np.float32), np.zeros(len(labels))
    order = np.random.Generator(np.random.PCG64(3))
    for _ in range(_EPOCHS):
        for i in order.permutation(len(labels)):
            slots, x = texts[i], rows[i]
            slack = 1 - sign[i] * float(weight[slots] @ x)
            new = min(max(dual[i] + slack, 0.0), cost[i])
            if new != dual[i]:
                weight[slots] += np.float32((new - dual[i]) * sign[i]) * x
                dual[i] = new
    return weight


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", fit_rows: int = FIT_ROWS) -> Model:
    """Learn from the labels 0 and 1; rows with another label, or an id not in ``docs``, are left out.

    With labels of one class or none the model gives every text that class's
    share, smoothed: nothing tells the texts apart then.
    """
    texts, known = with_labels(docs, labels, id_col, text_col, label_col)
    ratio = log_ratios(class_counts(texts, ngrams, BUCKETS))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(fit_rows + fit_rows // 4)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"label": batch.column(1), "slots": pa.array(
                [ngrams(t.as_py()).astype(np.int32) for t in batch.column(0)], pa.list_(pa.int32()))})

    sample = (texts.drop("label").join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id", "text")).select("text", "label")
              .mapInArrow(features, "label int, slots array<int>").toArrow())
    label = sample["label"].to_numpy()
    slots = [s.values.to_numpy() for s in sample["slots"]]
    if len(set(label.tolist())) < 2:
        share = (label.sum() + 1) / (len(label) + 2)
        return Model(ratio, np.zeros(BUCKETS, dtype=np.float32), 0.0, float(np.log(share / (1 - share))))
    held = max(len(label) // 5, 1)
    weight = hinge_weights(slots[held:], label[held:], ratio)
    model = Model(ratio, weight, 1.0, 0.0)
    slope, shift = logistic(np.array([model.margin(s) for s in slots[:held]]), label[:held])
    return Model(ratio, weight, slope, shift)


def scorer(model: Model) -> Callable[[Column], Column]:
    """Column function from text to the probability of label 1.

    Null and empty texts are scored as texts without n-grams.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held_out = in_fold("doc_id", 5, 0)
    model = fit(docs.where(~held_out), labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), scorer(model)(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))
