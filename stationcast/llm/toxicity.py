"""Toxicity scores from FTRL-proximal logistic regression.

A text's features are hashed: its words, the first letters of each word (so
that inflected forms share a feature), pairs of neighbouring words, and pairs
that skip one word. Each feature has its own learning rate, and the L1 term
leaves most weights at zero, so a model is a short list of slots and weights
that every task can hold.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import map_pieces, text_rows

SLOT_BITS = 20
#: A model is fitted on at most this many labelled rows.
SAMPLE_ROWS = 12_000
PREFIXES = (3, 4, 5)
KEPT_WORDS = 400_000

_NOT_LETTERS = re.compile(r"[\W_]+")


class _WordHashes(dict):
    """Numbers words and keeps the hashes of their letters and beginnings."""

    rows = np.zeros((1 << 16, 1 + len(PREFIXES)), np.uint64)

    def __missing__(self, word: str) -> int:
        number = len(self)
        if number == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        letters = _NOT_LETTERS.sub("", word)
        self.rows[number] = [xxhash.xxh3_64_intdigest(letters)] + [
            xxhash.xxh3_64_intdigest(letters[:n] + "*") if len(letters) > n else 0 for n in PREFIXES]
        self[word] = number
        return number


_hashes = _WordHashes()


def feature_slots(text: str) -> np.ndarray:
    """Slots of all features of ``text``, repeats included."""
    words = text.lower().split()
    if len(_hashes) > KEPT_WORDS:
        _hashes.clear()
    which = np.fromiter(map(_hashes.__getitem__, words), np.int64, len(words))
    rows = _hashes.rows[which]
    one = rows[:, 0]
    begins = rows[:, 1:].ravel()
    a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    found = np.concatenate([one, begins[begins > 0], one[:-1] * a + one[1:], one[:-2] * b + one[2:]])
    return ((found * a) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Slots with a weight other than zero, in ascending order."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << SLOT_BITS)
        table[self.slots] = self.weights
        return table


def fit_ftrl(rows: list[tuple[np.ndarray, int]], alpha: float = 1.0, beta: float = 1.0,
             l1: float = 8.0, l2: float = 0.0, passes: int = 5) -> ToxicityModel:
    """Learn from (distinct slots, label) rows, one after another."""
    size = 1 << SLOT_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last is the bias

    def weights(at: np.ndarray) -> np.ndarray:
        zi = z[at]
        w = -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(zi) <= l1, 0.0, w)

    for _ in range(passes):
        for slots, label in rows:
            at = np.append(slots, size)
            w = weights(at)
            error = _sigmoid(w.sum()) - label
            step = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha
            z[at] += error - step * w
            n[at] += error * error
    every = weights(np.arange(size + 1))
    slots = np.flatnonzero(every[:-1])
    return ToxicityModel(slots, every[slots], float(every[-1]))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                 **options) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    their id. Labels other than 0 and 1 and rows without an id are left out; of
    repeated labels the highest counts. Without labels every score is 0.5.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null")
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def make():
        def features(rows: dict) -> dict:
            return {"doc_id": rows["doc_id"], "toxic": rows["toxic"],
                    "slots": [np.unique(feature_slots(t)).tobytes() for t in rows["text"]]}
        return features

    chosen = text_rows(docs).join(F.broadcast(known), "doc_id")
    found = map_pieces(chosen, "doc_id long, toxic int, slots binary", make).collect()
    rows = sorted(((r.doc_id, bytes(r.slots), r.toxic) for r in found),
                  key=lambda r: (xxhash.xxh3_64_intdigest(str(r[0])), r))[:sample_rows]
    return fit_ftrl([(np.frombuffer(slots, np.int32), toxic) for _, slots, toxic in rows], **options)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
                   score_column: str = "score") -> DataFrame:
    """Add ``score_column`` (0 to 1) to every row of ``docs``.

    A null text is scored as the empty one. Other columns stay as they are; a
    column that already has the score's name is replaced.
    """
    kept = docs.drop(score_column)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)

    def make():
        table = model.dense()

        def scores(rows: dict) -> dict:
            made = []
            for text in rows[text_column]:
                slots = feature_slots(text or "")
                made.append(table[np.unique(slots[table[slots] != 0])].sum() + model.bias)
            return {**rows, score_column: _sigmoid(np.array(made))}
        return scores

    return map_pieces(kept, f"{fields}, `{score_column}` double", make)
