"""Toxicity of texts by a bidirectional gated recurrent network with attention.

A text is read in overlapping windows of words.  Each word enters with what the
labelled texts say about it as a whole (word input) and about its character
sequences (mean and largest over its runs of four bytes), so inflected and
compound forms count too.  The network reads a window in both directions,
attention weighs its words, and the highest window decides for the text.

Word and character statistics are counted over at most ``labelled.LABELLED_ROWS`` texts.  The network
is trained in numpy on at most ``FIT_ROWS`` texts of each label, chosen by a
hash of their id, a fifth of which turn its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm import words
from corate.llm.labelled import class_counts, in_fold, logistic, probability, with_labels

WINDOW = 32
STRIDE = 24
HIDDEN = 8
INPUTS = 3
FIT_ROWS = 2500
FLAG_SCORE = 0.3
_WORD_SLOTS, _CHAR_SLOTS = 1 << 19, 1 << 17
_PRIOR = 10.0
_STEPS, _BATCH, _RATE = 700, 64, 0.01


def _slots(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of each word; slot of each run of four bytes; where each word's runs begin.

    A run may begin or end with the gap beside the word.  Positions across a gap have the slot -1.
    """
    codes, start, end = words.spans(f" {text or ''}   ".encode(), words.ALNUM)
    word = (words.span_hashes(codes, start, end) >> np.uint64(45)).astype(np.int64)
    wide = codes.astype(np.uint32)
    run = wide[:-3] << np.uint32(24) | wide[1:-2] << np.uint32(16) | wide[2:-1] << np.uint32(8) | wide[3:]
    char = ((run * np.uint32(2654435761)) >> np.uint32(15)).astype(np.int64)
    return word, np.where((wide[1:-2] > 0) & (wide[2:-1] > 0), char, -1), start - 1


def _seen(text: str | None) -> np.ndarray:
    word, char, _ = _slots(text)
    return np.unique(np.concatenate((word, char[char >= 0] + _WORD_SLOTS)))


def lifts(counts: np.ndarray, share: float) -> np.ndarray:
    """log of how much more often texts with this slot are toxic than texts at large; 0 for unseen ones."""
    return np.log((counts[1] + _PRIOR * share) / ((counts.sum(axis=0) + _PRIOR) * share)).astype(np.float32)


def inputs(text: str | None, lift: np.ndarray) -> np.ndarray:
    """A row per word: its lift, and the mean and largest lift of its runs of bytes."""
    word, char, begin = _slots(text)
    if not len(word):
        return np.zeros((0, INPUTS), dtype=np.float32)
    runs = np.where(char >= 0, lift[_WORD_SLOTS + char], 0)
    n = np.maximum(np.add.reduceat(char >= 0, begin, dtype=np.int64), 1)
    return np.stack((lift[word], np.add.reduceat(runs, begin) / n, np.maximum.reduceat(runs, begin)), axis=1).astype(np.float32)


def windows(n_words: int) -> np.ndarray:
    """First words of the overlapping windows that cover a text; one for a text without words."""
    return np.arange(0, max(n_words - WINDOW + STRIDE, 1), STRIDE)


class Network:
    """Weights and both passes; the first axis of recurrent arrays is the reading direction."""

    def __init__(self, seed: int = 1):
        rng = np.random.Generator(np.random.PCG64(seed))
        h = HIDDEN

        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.weights = {"x": normal(2, INPUTS, 3 * h), "b": np.zeros((2, 1, 3 * h), np.float32), "h": normal(2, h, 3 * h),
                        "attend": np.zeros((2 * h, 1), np.float32), "out": normal(2 * h, 1), "bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of windows ``x`` (time, window, input); ``real`` (time, window) tells words from padding."""
        w, h = self.weights, HIDDEN
        both, mask = np.stack((x, x[::-1]), axis=1), np.stack((real, real[::-1]), axis=1)[..., None]
        given = both @ w["x"] + w["b"]
        state, steps = np.zeros((2, x.shape[1], h), np.float32), []
        for t in range(len(x)):
            own = state @ w["h"]
            gates = 1 / (1 + np.exp(-(given[t, ..., :2 * h] + own[..., :2 * h])))
            reset, keep = gates[..., :h], gates[..., h:]
            new = np.tanh(given[t, ..., 2 * h:] + reset * own[..., 2 * h:])
            steps.append((state, own, reset, keep, new))
            state = np.where(mask[t], new + keep * (state - new), state)
        states = np.stack([s[0] for s in steps[1:]] + [state])
        read = np.concatenate((states[:, 0], states[::-1, 1]), axis=-1)
        weigh = np.where(real, (read @ w["attend"])[..., 0], -1e9)
        weigh = np.exp(weigh - weigh.max(axis=0))
        weigh /= weigh.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weigh, read)
        return (pooled @ w["out"])[:, 0] + w["bias"], (both, mask, steps, read, weigh, pooled)

    def gradients(self, error: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Of the weights, for the error of each logit."""
        w, h = self.weights, HIDDEN
        both, mask, steps, read, weigh, pooled = kept
        grad = {"out": pooled.T @ error[:, None], "bias": error.sum(keepdims=True), "h": np.zeros_like(w["h"])}
        to_pooled = error[:, None] * w["out"][:, 0]
        to_weigh = np.einsum("tbh,bh->tb", read, to_pooled)
        to_weigh = weigh * (to_weigh - (weigh * to_weigh).sum(axis=0))
        grad["attend"] = np.einsum("tbh,tb->h", read, to_weigh)[:, None]
        to_read = weigh[..., None] * to_pooled + to_weigh[..., None] * w["attend"][:, 0]
        outer = np.stack((to_read[..., :h], to_read[::-1, :, h:]), axis=1)
        to_given = np.zeros((*both.shape[:-1], 3 * h), np.float32)
        to_state = np.zeros_like(steps[0][0])
        for t in reversed(range(len(steps))):
            state, own, reset, keep, new = steps[t]
            total = to_state + outer[t]
            active = total * mask[t]
            to_new = active * (1 - keep) * (1 - new * new)
            to_keep = active * (state - new) * keep * (1 - keep)
            to_reset = to_new * own[..., 2 * h:] * reset * (1 - reset)
            to_given[t] = np.concatenate((to_reset, to_keep, to_new), axis=-1)
            to_own = np.concatenate((to_reset, to_keep, to_new * reset), axis=-1)
            grad["h"] += state.transpose(0, 2, 1) @ to_own
            to_state = total - active + active * keep + to_own @ w["h"].transpose(0, 2, 1)
        grad["x"] = np.einsum("tdbi,tdbg->dig", both, to_given)
        grad["b"] = to_given.sum(axis=(0, 2))[:, None]
        return grad


def _laid(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of several texts as (time, window, input) with their mask, and each text's first window."""
    begin = [windows(len(r)) for r in rows]
    base = np.cumsum([0, *(len(r) for r in rows)])
    first = np.concatenate([b + at for b, at in zip(begin, base, strict=False)])
    last = np.repeat(base[1:], [len(b) for b in begin])
    at = first + np.arange(WINDOW)[:, None]
    real = at < last
    every = np.concatenate((*rows, np.zeros((1, INPUTS), np.float32)))
    return every[np.where(real, at, len(every) - 1)], real, np.cumsum([0, *(len(b) for b in begin[:-1])])


def highest(network: Network, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest logit over all its windows, and that window's first word."""
    logit, place = [], []
    at = 0
    while at < len(rows):
        upto, n = at, 0
        while upto < len(rows) and (upto == at or n + len(rows[upto]) < 60_000):
            n += len(rows[upto])
            upto += 1
        x, real, first = _laid(rows[at:upto])
        found = network.forward(x, real)[0]
        for r, part in zip(rows[at:upto], np.split(found, first[1:]), strict=True):
            logit.append(part.max())
            place.append(windows(len(r))[part.argmax()])
        at = upto
    return np.array(logit), np.array(place)


def train(rows: list[np.ndarray], labels: np.ndarray) -> Network:
    """Fit on each text's highest window, found anew in each epoch, and one more window of clean texts (Adam)."""
    network, rng = Network(), np.random.Generator(np.random.PCG64(5))
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step = 0
    while step < _STEPS:
        # Before the first epoch the words' own inputs point to the window.
        place = highest(network, rows)[1] if step else np.array(
            [max(windows(len(r)), key=lambda at, r=r: r[at:at + WINDOW].clip(0).sum()) for r in rows])
        picked = [(r[p:p + WINDOW], y) for r, p, y in zip(rows, place, labels, strict=True)]
        picked += [(r[p:p + WINDOW], 0) for r, y in zip(rows, labels, strict=True) if not y for p in [rng.choice(windows(len(r)))]]
        for some in np.array_split(rng.permutation(len(picked)), max(len(picked) // _BATCH, 1)):
            x, real, _ = _laid([picked[i][0] for i in some])
            logit, kept = network.forward(x, real)
            error = (probability(logit) - np.array([picked[i][1] for i in some])) / len(some)
            step += 1
            for k, g in network.gradients(error.astype(np.float32), kept).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                network.weights[k] -= (_RATE * (mean[k] / (1 - 0.9 ** step))
                                       / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return network


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        fit_rows: int = FIT_ROWS) -> tuple[np.ndarray, Network, float, float]:
    """(lifts, network, slope, shift) learned from the labels 0 and 1.

    Rows with another label or an id not in ``docs`` are left out.  With labels
    of one class or none every text gets that class's smoothed share.
    """
    texts, known = with_labels(docs, labels, id_col, text_col, label_col)
    counts = class_counts(texts, _seen, _WORD_SLOTS + _CHAR_SLOTS)
    order = [F.xxhash64("id"), F.col("id")]
    chosen = known.where("label = 1").orderBy(*order).limit(fit_rows).union(
        known.where("label = 0").orderBy(*order).limit(fit_rows))
    n0, n1 = (known.where(f"label = {i}").count() for i in (0, 1))
    share = (n1 + 1) / (n0 + n1 + 2)
    sample = texts.drop("label").join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id", "text")).toArrow()
    label = sample["label"].to_numpy()
    if len(set(label.tolist())) < 2:
        return lifts(counts, share), Network(), 0.0, float(np.log(share / (1 - share)))
    rows, own = [], np.zeros(counts.shape[1], np.float32)
    for text, y in zip(sample["text"], label, strict=True):
        # Without the text's own count, which new texts lack as well.
        seen = _seen(text.as_py())
        counts[y, seen] -= 1
        own[seen] = lifts(counts[:, seen], share)
        counts[y, seen] += 1
        rows.append(inputs(text.as_py(), own))
    held = max(len(rows) // 5, 1)
    network = train(rows[held:], label[held:])
    slope, shift = logistic(highest(network, rows[:held])[0], label[:held])
    # The sample has more toxic texts than the labels at large.
    sampled = label.mean()
    shift += float(np.log(share / (1 - share)) - np.log(sampled / (1 - sampled)))
    return lifts(counts, share), network, slope, shift


def with_toxicity(docs: DataFrame, model: tuple[np.ndarray, Network, float, float], text_col: str = "text") -> DataFrame:
    """(every column of ``docs`` but the text, score), the probability of label 1.

    Null and empty texts are one window without words.
    """
    lift, network, slope, shift = model
    others = [c for c in docs.columns if c not in (text_col, "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                logit, _ = highest(network, [inputs(t.as_py(), lift) for t in part.column(0)])
                yield pa.record_batch([*part.columns[1:], pa.array(probability(slope * logit + shift).astype(np.float64))],
                                      names=[*others, "score"])

    rows = docs.select(text_col, *others)
    schema = rows.drop(text_col).withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = in_fold("doc_id", 4, 2)
    model = fit(docs.where(~held_out), labels.where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= FLAG_SCORE).cast("int").alias("predicted"))
