"""Toxicity scores from non-negative positive-unlabelled learning.

The classifier learns from texts that people confirmed as toxic and from a sample of
texts nobody has to have judged. With the class prior ``p``, the risk on clean texts is
what the unlabelled sample shows less the share ``p`` that toxic texts have in it. That
difference cannot be negative in truth, so training never lets it pay to go below zero.

The model is linear in the distinct words of a text and their first four letters,
hashed to ``SLOTS`` weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from ledgerlake.llm.arrow import appended, in_slices, schema_with

SLOTS = 1 << 20
WORD = re.compile(r"\w+")


def word_slots(text: str) -> np.ndarray:
    """Slots of the distinct words of a text, lower-cased, and of their beginnings."""
    words = set(WORD.findall(text.lower()))
    words |= {w[:4] + "*" for w in words}
    return np.fromiter((xxh3_64_intdigest(w) % SLOTS for w in words), np.int32, len(words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class Texts:
    """A sample of texts as lists of slots, for sums over each text and over each slot."""

    def __init__(self, slots: list[np.ndarray]):
        self.rows = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
        self.slots = np.concatenate([np.empty(0, np.int64), *slots]).astype(np.int64)
        self.count = len(slots)

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.rows, weights[self.slots], self.count) + bias

    def gradient(self, by_text: np.ndarray, size: int) -> tuple[np.ndarray, float]:
        return np.bincount(self.slots, by_text[self.rows], size), by_text.sum()


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 200, decay: float = 1e-3, least: int = 3) -> tuple[np.ndarray, float]:
    """Weights of the slots and a bias, by accelerated gradient descent on the non-negative risk with the logistic loss.

    A slot counts by how far its presence is from its share in the unlabelled texts, in
    units of its spread, so that common words do not stand for the length of a text.
    Only slots in fewer than ``least`` texts keep weight zero, however large the sample is,
    so that languages with a small share of it are learned too; ``decay`` restrains rare
    slots. The step size follows from how strongly the slots vary together: a larger one
    would swing between languages. Without toxic or unlabelled texts every text scores the prior.
    """
    start = float(np.log(max(prior, 1e-4) / max(1 - prior, 1e-4)))
    weights = np.zeros(SLOTS)
    if not toxic or not unlabelled:
        return weights, start
    used, counts = np.unique(np.concatenate([*toxic, *unlabelled]), return_counts=True)
    used = used[counts >= least]
    number = np.full(SLOTS, -1)
    number[used] = np.arange(len(used))
    positive, other = (Texts([number[s][number[s] >= 0] for s in texts]) for texts in (toxic, unlabelled))
    share = np.bincount(other.slots, minlength=len(used)) / other.count
    unit = 1 / np.sqrt(share * (1 - share) + 0.01)
    # The largest variance in any direction, by power iteration; the loss bends by a quarter of it at most.
    direction, variance = np.full(len(used), 1 / np.sqrt(max(len(used), 1))), 0.0
    for _ in range(15):
        own = direction * unit
        by_slot, total = other.gradient(other.logits(own, -share @ own) / other.count, len(used))
        direction = (by_slot - share * total) * unit
        variance = float(np.linalg.norm(direction))
        direction = direction / max(variance, 1e-12)
    rate = 4 / (1.2 * max(variance, 1.0))
    values = last = np.append(np.zeros(len(used)), start)  # the bias stands last
    for step in range(steps):
        ahead = values + step / (step + 3) * (values - last)
        own = ahead[:-1] * unit
        p, u = (t.logits(own, ahead[-1] - share @ own) for t in (positive, other))
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        if clean_risk >= 0:  # prior * (loss as toxic - loss as clean) is linear in the logit
            by_toxic, by_other = np.full(len(p), -prior / len(p)), _sigmoid(u) / len(u)
        else:  # undo what made the clean risk negative
            by_toxic, by_other = prior * _sigmoid(p) / len(p), -_sigmoid(u) / len(u)
        (a, bias_a), (b, bias_b) = positive.gradient(by_toxic, len(used)), other.gradient(by_other, len(used))
        slope = (a + b - share * (bias_a + bias_b)) * unit + decay * ahead[:-1]
        last, values = values, ahead - rate * np.append(slope, bias_a + bias_b)
    weights[used] = values[:-1] * unit
    return weights, float(values[-1] - share @ weights[used])


def held_out(key: str = "doc_id"):
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, toxic_rows: int = 3_000, unlabelled_rows: int = 8_000) -> tuple[np.ndarray, float]:
    """Learns from at most ``toxic_rows`` confirmed toxic documents and ``unlabelled_rows`` others, none of them held out.

    The class prior is the share of toxic documents among all labelled ones that are not held out.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    drawn = lambda rows, most: rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    toxic = drawn(known.where("toxic = 1"), toxic_rows).withColumn("toxic", F.lit(True))
    others = drawn(docs.where(~held_out() & F.col("doc_id").isNotNull()), unlabelled_rows).withColumn("toxic", F.lit(False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            slots = pa.array([word_slots(t or "") for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), slots], names=["toxic", "slots"])

    # The sample is bounded by its two parameters, so it may be sent to every task and to the driver.
    sample = docs.select("doc_id", "text").join(F.broadcast(toxic.union(others)), "doc_id")
    rows = sample.select("toxic", "text").mapInArrow(read, "toxic boolean, slots array<int>").toArrow()
    by_kind = {True: [], False: []}
    for kind, slots in zip(rows.column("toxic").to_pylist(), rows.column("slots")):
        by_kind[kind].append(slots.values.to_numpy())
    return train(by_kind[True], by_kind[False], prior)


def score(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1, higher: more likely toxic) to every row. Null and empty texts score by the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in in_slices(batches, text):
            logits = [float(weights[word_slots(t or "")].sum(dtype=np.float64)) + bias for t in batch.column(text).to_pylist()]
            yield appended(batch, {"score": pa.array(_sigmoid(np.array(logits, np.float64)))})

    return docs.mapInArrow(run, schema_with(docs, {"score": T.DoubleType()}))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out from training, its score and the predicted label."""
    model = fit(docs, labels)
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
