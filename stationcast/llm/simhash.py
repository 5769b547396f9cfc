"""Near-duplicate texts by SimHash fingerprints and a vantage-point tree.

A text's fingerprint is the bitwise majority of its word shingles' hashes.
Distinct fingerprints are then dealt to the leaves of a vantage-point tree:
at each node, those within the node's radius of its vantage point go left and
the others right. By the triangle inequality, a fingerprint on the right can
only be close to one on the left if it lies within ``max_bits`` of the
boundary, so only those also visit the left side. Every pair within
``max_bits`` thus meets in some leaf, which one task searches exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import free_name, map_pieces, stored, text_rows
from stationcast.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
LEAF_FINGERPRINTS = 2_000
#: The tree is fitted on at most this many fingerprints; all are dealt by it.
SAMPLE_FINGERPRINTS = 100_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """64-bit SimHash of a text's lower-cased words (A to Z only).

    Shorter texts are one shingle; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())],
                      np.uint64)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[k:k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits``, the fingerprint as a signed long."""
    def make():
        def mark(rows: dict) -> dict:
            found = np.array([fingerprint(t, shingle_words) for t in rows["text"]], np.uint64)
            return {"doc_id": rows["doc_id"], "text_hash": rows["text_hash"], "bits": found.view(np.int64)}
        return mark
    return map_pieces(text_rows(docs).withColumn("text_hash", F.xxhash64("text")),
                      "doc_id long, text_hash long, bits long", make)


class VantageTree:
    """A vantage-point tree over 64-bit fingerprints, in level order."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.points = np.zeros((1 << depth) - 1, np.uint64)
        self.radii = np.full((1 << depth) - 1, 32, np.int64)
        groups = [sample]
        draw = np.random.default_rng(SEED)
        for node in range(len(self.points)):
            group = groups[node]
            groups[node] = None
            if len(group):
                self.points[node] = group[draw.integers(len(group))]
                away = np.bitwise_count(group ^ self.points[node]).astype(np.int64)
                self.radii[node] = np.median(away)
                left = away <= self.radii[node]
                groups += [group[left], group[~left]]
            else:
                self.points[node] = draw.integers(1 << 63)
                groups += [group, group]

    def leaves(self, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Index into ``marks`` and leaf for each leaf that a fingerprint visits."""
        at, node = np.arange(len(marks)), np.zeros(len(marks), np.int64)
        for _ in range(self.depth):
            beyond = (np.bitwise_count(marks[at] ^ self.points[node]).astype(np.int64)
                      - self.radii[node])
            near = (beyond > 0) & (beyond <= max_bits)
            at = np.concatenate([at, at[near]])
            node = np.concatenate([2 * node + 1 + (beyond > 0), 2 * node[near] + 1])
        return at, node


def _leaf_groups(leaf: pa.Table, max_bits: int) -> pa.Table:
    """Link each fingerprint of a leaf to the first of its group, if it has others."""
    left = np.unique(leaf["bits"].to_numpy()).view(np.uint64)
    a, b = [], []
    while len(left):
        first, left = left[0], left[1:]
        reached, waiting = [first], [first]
        while waiting and len(left):
            near = np.bitwise_count(left ^ waiting.pop()) <= max_bits
            if near.any():
                found = left[near]
                left = left[~near]
                reached.extend(found)
                waiting.extend(found)
        if len(reached) > 1:
            a.extend(reached[1:])
            b.extend([first] * (len(reached) - 1))
    return pa.table({"a": np.array(a, np.uint64).view(np.int64), "b": np.array(b, np.uint64).view(np.int64)})


def close_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS,
                       leaf_fingerprints: int = LEAF_FINGERPRINTS) -> DataFrame:
    """Edges (a, b) that connect all distinct ``bits`` within ``max_bits``.

    Groups are linked to one of their members rather than pair by pair.
    """
    total = marks.count()
    if not total:
        return marks.select(F.col("bits").alias("a"), F.col("bits").alias("b"))
    depth = int(np.ceil(np.log2(max(1, total / leaf_fingerprints))))
    share = min(1.0, SAMPLE_FINGERPRINTS / total)
    picked = marks.where(F.pmod(F.xxhash64("bits"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = np.array([r.bits for r in picked.orderBy(F.xxhash64("bits")).limit(SAMPLE_FINGERPRINTS)
                       .collect()], np.int64).view(np.uint64)
    tree = VantageTree(sample, depth)

    def make():
        def deal(rows: dict) -> dict:
            found = np.array(rows["bits"], np.int64)
            at, leaf = tree.leaves(found.view(np.uint64), max_bits)
            return {"leaf": leaf, "bits": found[at]}
        return deal

    return (map_pieces(marks.select("bits"), "leaf long, bits long", make).groupBy("leaf")
            .applyInArrow(lambda leaf: _leaf_groups(leaf, max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints link within ``max_bits``.

    Returns one row for each input row: doc_id, fingerprint (16 hexadecimal
    digits), component_id (the smallest id in its group), group_key (one number
    for each group) and text_hash. Null and empty texts share fingerprint zero
    and link like any other. A group whose rows have no id has a null
    component_id.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    marks = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "marks")
    groups = connected_components(close_fingerprints(marks, max_bits))
    grouped = (marks.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
               .withColumn("component", F.coalesce("component", "bits")))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(lowest, "component").select("bits", "component_id", "component"),
                   "groups")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id",
        F.col("component").alias("group_key"), "text_hash")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id.

    Rows without an id stay only where a group has no other. All columns are kept.
    """
    chosen = (near_duplicates(docs, shingle_words, max_bits).groupBy("group_key")
              .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("row")))
    doc_id, text_hash = free_name(docs, "kept_id"), free_name(docs, "kept_hash")
    keep = chosen.select(F.col("row.doc_id").alias(doc_id), F.col("row.text_hash").alias(text_hash))
    return (docs.join(keep, [F.col("doc_id").cast("long").eqNullSafe(F.col(doc_id)),
                             F.xxhash64(F.coalesce("text", F.lit(""))) == F.col(text_hash)])
            .dropDuplicates([doc_id, text_hash]).select(*docs.columns))
