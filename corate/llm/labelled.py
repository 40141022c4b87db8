"""What the classifiers share: folds by id, counts over labelled texts, probabilities from margins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.session import materialized

#: Labelled documents that a classifier learns from.
LABELLED_ROWS = 200_000


def in_fold(column: str, folds: int, one: int) -> Column:
    """Whether the id falls into this one of ``folds`` parts; never for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == one, F.lit(False))


def with_labels(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                most: int = LABELLED_ROWS) -> tuple[DataFrame, DataFrame]:
    """(id, text, label) of documents labelled 0 or 1, and (id, label) alone; the higher of an id's labels counts.

    At most ``most`` ids take part, chosen by a hash.  They are few enough to go
    to every task, so the texts are never shuffled.
    """
    known = materialized(
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label")).orderBy(F.xxhash64("id"), "id").limit(most), "labels")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id"), known


def class_counts(texts: DataFrame, slots_of: Callable[[str | None], np.ndarray], slots: int) -> np.ndarray:
    """In how many texts of label 0 and of label 1 each slot occurs, over all rows (text, label)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, slots), dtype=np.int32)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                total[label, slots_of(text.as_py())] += 1
        used = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch({"slot": pa.array(used.astype(np.int32)), "n0": pa.array(total[0, used]),
                               "n1": pa.array(total[1, used])})

    rows = (texts.select("text", "label").mapInArrow(count, "slot int, n0 int, n1 int")
            .groupBy("slot").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow())
    out = np.zeros((2, slots))
    out[:, rows["slot"].to_numpy()] = rows["n0"].to_numpy(), rows["n1"].to_numpy()
    return out


def logistic(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities (Newton steps on smoothed targets)."""
    target = np.where(labels == 1, 1 - 1 / (2 + (labels == 1).sum()), 1 / (2 + (labels == 0).sum()))
    x, at = np.c_[margin, np.ones(len(margin))], np.zeros(2)
    for _ in range(40):
        p = probability(x @ at)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - target) + 1e-2 * at)
        at = at - step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return float(at[0]), float(at[1])


def probability(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
