"""Pack documents into training sequences by the sum-of-squares rule.

A piece goes to the open sequence whose choice makes the sum, over all gap
sizes, of the squared number of open sequences with that gap smallest; a new
sequence opens only when the piece fits nowhere. Longest pieces come first.

Pieces of one length are interchangeable, so the placing works on the number
of pieces of each length, which has as many entries as a sequence has tokens,
however large the corpus is. Beyond ``plan_pieces`` pieces, a fraction of each
count is placed and every full sequence of that plan is used many times; what
is left over is placed in the same way. Where few sequences come out full, the
others are used as often, so the plan stays small. Spark then numbers the pieces of each
length and looks up where each number goes.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from stationcast.llm.batches import map_pieces, stored, text_rows
from stationcast.llm.token_ids import END_ID, encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
PLAN_PIECES = 200_000


def place_lengths(counts: np.ndarray, capacity: int) -> list[list[tuple[int, int]]]:
    """Sequences as lists of (length, offset); ``counts[n]`` pieces have length n."""
    sequences: list[list[tuple[int, int]]] = []
    open_with = [[] for _ in range(capacity + 1)]  # by gap
    number = np.zeros(capacity + 1, np.int64)
    for length in range(capacity, 0, -1):
        for _ in range(int(counts[length])):
            gaps = np.flatnonzero(number[length:]) + length
            if len(gaps):
                left = gaps - length
                # Half the change of the sum of squares, but for a constant.
                change = np.where(left > 0, number[left] + 1, 0) - number[gaps]
                gap = int(gaps[change.argmin()])
                sequence = open_with[gap].pop()
                number[gap] -= 1
            else:
                gap, sequence = capacity, len(sequences)
                sequences.append([])
            sequences[sequence].append((length, capacity - gap))
            if gap > length:
                open_with[gap - length].append(sequence)
                number[gap - length] += 1
    return sequences


def placement_plan(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS,
                   plan_pieces: int = PLAN_PIECES) -> dict[str, np.ndarray]:
    """Where the r-th piece of each length goes.

    Returns runs sorted by (length, rank): pieces of ``length`` ranked from
    ``rank`` go to sequences from ``sequence`` on, one each, at ``offset``.
    """
    left = counts.astype(np.int64).copy()
    ranked = np.zeros_like(left)
    runs: list[tuple[int, int, int, int]] = []
    used = 0
    while left.sum():
        times = int(left.sum() // plan_pieces) + 1
        share = left // times
        sequences = place_lengths(share, capacity)
        # Of a plan used many times, sequences with a wide gap are placed anew,
        # unless most pieces leave such gaps.
        full = [s for s in sequences if sum(n for n, _ in s) >= capacity * 0.998]
        if times > 1 and sum(map(len, full)) > 0.1 * share.sum():
            sequences = full
        elif times > 1 and plan_pieces < 50 * capacity:
            # A plan with few pieces of each length tells little about what fits.
            plan_pieces = 50 * capacity
            continue
        for sequence in sequences:
            for length, offset in sequence:
                runs.append((length, int(ranked[length]), used, offset))
                ranked[length] += times
                left[length] -= times
            used += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def document_pieces(docs: DataFrame, tokenizer: str | None = None,
                    capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text), each at most ``capacity`` long.

    A document is its ids and an end id (a null text has the end id alone).
    Only longer documents are cut; then the first piece takes the remainder.
    ``lane`` and ``turn`` number the pieces of each length within a task.
    """
    file = tokenizer_path(tokenizer)

    def make():
        encode = encoder(file).encode
        lane, turns = TaskContext.get().partitionId(), Counter()

        def cut(rows: dict) -> dict:
            ids, counts = encode(rows["text"])
            stream = np.insert(ids, np.cumsum(counts), END_ID).astype("<u4")
            made = {name: [] for name in
                    ("doc_id", "piece", "start", "length", "ids_crc32", "lane", "turn")}
            begin = 0
            for doc_id, size in zip(rows["doc_id"], (counts + 1).tolist()):
                at = 0
                for piece in range(-(-size // capacity)):
                    length = (size - 1) % capacity + 1 if piece == 0 else capacity
                    for name, value in (
                            ("doc_id", doc_id), ("piece", piece), ("start", at), ("length", length),
                            ("ids_crc32", zlib.crc32(stream[begin + at:begin + at + length])),
                            ("lane", lane), ("turn", turns[length])):
                        made[name].append(value)
                    turns[length] += 1
                    at += length
                begin += size
            return made

        return cut

    return map_pieces(text_rows(docs), "doc_id long, piece int, start long, length long, "
                      "ids_crc32 long, lane int, turn long", make)


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, plan_pieces: int = PLAN_PIECES) -> DataFrame:
    """Pieces of ``docs`` with the ``sequence_id`` and ``offset`` they get.

    Every document yields at least one piece, repeated rows and rows without
    an id included; an empty table yields no rows. Full pieces fill sequences
    of their own.
    """
    pieces = stored(document_pieces(docs, tokenizer, capacity), "pieces")
    by_lane = pieces.groupBy("length", "lane").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("lane").rowsBetween(
        Window.unboundedPreceding, -1)
    before = by_lane.select("length", "lane",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect():
        counts[row.length] = row.n
    plan = placement_plan(counts, capacity, plan_pieces)
    bits = 40
    keys = (plan["length"] << bits) | plan["rank"]

    def make():
        def place(rows: dict) -> dict:
            rank = np.array(rows["rank"], np.int64)
            length = np.array(rows["length"], np.int64)
            run = np.searchsorted(keys, (length << bits) | rank, side="right") - 1
            return {**rows, "sequence_id": plan["sequence"][run] + rank - plan["rank"][run],
                    "offset": plan["offset"][run]}
        return place

    ranked = pieces.join(before, ["length", "lane"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("turn")).alias("rank"))
    return map_pieces(ranked, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                      "sequence_id long, offset long", make)
