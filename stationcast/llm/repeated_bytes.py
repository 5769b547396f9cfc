"""Find and cut every byte string of ``length`` bytes that occurs twice.

Comparing all suffixes of a corpus at once needs one huge sort. Here each
window of ``length`` bytes is led by an anchor: of the short strings in it, the
one with the smallest hash. Equal windows have equal anchors, so only windows
under the same anchor can be equal, and neighbouring windows mostly share one.

* An anchor that occurs once has no repeated windows.
* Where all its surroundings are equal, all its windows are repeated.
* The rest, at the borders of repeated passages, is put in suffix order up to
  ``length`` bytes. There, the previous and the next position with the same
  prefix are an earlier and a later match of at least ``length`` bytes.

Surroundings of one anchor that are too many for one such sort are compared by
hashes of their windows: within a task while it can hold them, else Spark counts
the hashes.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import map_pieces, stored, text_rows

LENGTH = 400
ANCHOR = 48
#: Different surroundings of one anchor that a task settles: about as many as one
#: suffix sort holds. Anchors with more are settled by hashes that Spark counts.
MOST_TOGETHER = 3_000
_BLOCK = 1 << 21
_SEGMENT = 1 << 23

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        size = 1 << int(size).bit_length()
        for k, factor in enumerate((_MULTIPLIER, _INVERSE)):
            _powers[k] = np.cumprod(np.concatenate(
                [np.ones(1, np.uint64), np.full(size, factor, np.uint64)]))
    return _powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Hashes:
    """Hashes of any substring of ``data`` from one pass over it."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[:len(data)])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        count = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def anchor_runs(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share an anchor: first, last, the hash of the
    anchor, and the hash of all bytes that the run's windows cover."""
    hashes = _Hashes(data)
    short = hashes.all(anchor)
    span = length - anchor + 1
    windows = len(data) - length + 1
    # Equal hashes are told apart by position, so the first of them leads.
    low = np.uint64(24)
    order = ((short >> low) << low) | np.arange(len(short), dtype=np.uint64)
    rows = np.concatenate([order, np.full(-len(order) % span, 2**64 - 1, np.uint64)]).reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.concatenate([first[1:], [windows]]) - 1
    leader = short[(least[first] & np.uint64((1 << 24) - 1)).astype(np.int64)]
    around = hashes.of(first, last + length) ^ (last - first).astype(np.uint64)
    return first, last, leader.view(np.int64), around.view(np.int64)


def repeated_windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``texts``, one after another: whether an equal window
    comes earlier, and whether one comes later.

    The suffixes are sorted by their first ``length`` bytes, doubling the bytes
    compared; below 2^21 bytes, two ranks and a position fit one 64-bit integer.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    n, bits = len(data), np.uint64(21)
    mask = np.uint64((1 << 21) - 1)
    places = np.arange(n, dtype=np.uint64)

    def ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ordered = np.sort((keys << bits) | places)
        at = (ordered & mask).astype(np.int64)
        new = np.concatenate([[False], (ordered[1:] >> bits) != (ordered[:-1] >> bits)])
        rank = np.empty(n, np.uint64)
        rank[at] = np.cumsum(new)
        return rank, at, new

    def later(values: np.ndarray, step: int) -> np.ndarray:
        return np.concatenate([values[step:], np.zeros(min(step, n), values.dtype)])[:n]

    reach = min(5, length)
    keys = np.zeros(n, np.uint64)
    for k in range(reach):
        keys = (keys << np.uint64(8)) | later(data, k)
    rank, at, _ = ranks(keys)
    while reach < length:
        step = min(reach, length - reach)
        rank, at, _ = ranks((rank << bits) | later(rank, step))
        reach += step
    counts = [len(t) - length + 1 for t in texts]
    starts = np.cumsum([0] + [len(t) for t in texts[:-1]])
    valid = np.zeros(n, bool)
    for start, count in zip(starts.tolist(), counts):
        valid[start:start + count] = True
    order = at[valid[at]]
    same = rank[order[1:]] == rank[order[:-1]]
    earlier_match, later_match = np.zeros(n, bool), np.zeros(n, bool)
    earlier_match[order[1:]] = same
    later_match[order[:-1]] = same
    return earlier_match[valid], later_match[valid]


def _window_hashes(text: bytes, length: int) -> np.ndarray:
    return _Hashes(np.frombuffer(text, np.uint8)).all(length).view(np.int64)


def _runs(flags: np.ndarray) -> np.ndarray:
    """First and last index of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2) - [0, 1]


def _settle(group: pa.Table, length: int) -> pa.Table:
    """Repeated window starts among surroundings that share anchors."""
    numbers: dict[tuple[int, bytes], int] = {}
    which = np.array([numbers.setdefault(k, len(numbers)) for k in
                      zip(group["anchor"].to_pylist(), group["around"].to_pylist())])
    copies = np.bincount(which)
    flags: dict[tuple[int, bytes], np.ndarray] = {}
    block: list[tuple[int, bytes]] = []

    def settle_block() -> None:
        texts = [text for _, text in block]
        if sum(map(len, texts)) <= _BLOCK:
            earlier, later = repeated_windows(texts, length)
            found = earlier | later
        else:
            _, which, times = np.unique(np.concatenate([_window_hashes(t, length) for t in texts]),
                                        return_inverse=True, return_counts=True)
            found = times[which] > 1
        flags.update(zip(block, np.split(found, np.cumsum([len(t) - length + 1 for t in texts])[:-1])))
        block.clear()

    # Equal windows share an anchor, so a block holds all surroundings of its anchors.
    for _, same in groupby(sorted(numbers), key=itemgetter(0)):
        found = list(same)
        if block and sum(len(text) for _, text in block + found) > _BLOCK:
            settle_block()
        block += found
    settle_block()
    keys = list(numbers)
    made = {name: [] for name in ("doc_id", "tag", "first", "last")}
    for doc_id, tag, first, k in zip(group["doc_id"].to_pylist(), group["tag"].to_pylist(),
                                     group["first"].to_pylist(), which.tolist()):
        found = flags[keys[k]] | (copies[k] > 1)
        for begin, end in _runs(found).tolist():
            for name, value in zip(made, (doc_id, tag, first + begin, first + end)):
                made[name].append(value)
    return pa.table({name: pa.array(values, pa.int64()) for name, values in made.items()})


def repeated_starts(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR,
                    most_together: int = MOST_TOGETHER) -> DataFrame:
    """Ranges ``first`` to ``last`` of window starts that also occur elsewhere.

    ``docs`` has doc_id, tag (a hash of the text) and text; equal rows share
    their ranges.
    """
    long_texts = docs.where(F.octet_length("text") >= length)

    def make_runs():
        def runs(rows: dict) -> dict:
            made = {name: [] for name in ("doc_id", "tag", "first", "last", "anchor", "around")}
            for doc_id, tag, text in zip(rows["doc_id"], rows["tag"], rows["text"]):
                data = np.frombuffer(text.encode(), np.uint8)
                for start in range(0, len(data) - length + 1, _SEGMENT):
                    found = anchor_runs(data[start:start + _SEGMENT + length - 1], length, anchor)
                    made["doc_id"] += [doc_id] * len(found[0])
                    made["tag"].append(np.full(len(found[0]), tag))
                    for name, values in zip(("first", "last", "anchor", "around"), found):
                        made[name].append(values + start if name in ("first", "last") else values)
            return {k: v if k == "doc_id" else np.concatenate(v) for k, v in made.items()}
        return runs

    runs = stored(map_pieces(long_texts, "doc_id long, tag long, first long, last long, anchor long, "
                             "around long", make_runs).withColumn("run", F.monotonically_increasing_id()), "runs")
    # Stored, so that Spark can split the join where one anchor has a large share of the runs.
    anchors = stored(runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("low"),
                                                F.max("around").alias("high")).where("n > 1"), "anchors")
    shared = stored(runs.join(anchors, "anchor").select(
        "doc_id", "tag", "first", "last", "anchor", "around", "run", (F.col("low") == F.col("high")).alias("equal")),
        "shared")
    # Of equal surroundings, all windows are repeated, and one stands for all against the others.
    mixed = shared.where("not equal")
    kinds = stored(mixed.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min("run").alias("chosen")),
                   "kinds")
    frequent = stored(kinds.groupBy("anchor").count().where(F.col("count") > most_together)
                      .select("anchor", F.lit(True).alias("frequent")), "frequent")
    marked = stored(mixed.join(kinds, ["anchor", "around"]), "marked")
    borders = (marked.where("run = chosen").join(frequent, "anchor", "left")
               .withColumn("frequent", F.coalesce("frequent", F.lit(False))).groupBy("doc_id", "tag")
               .agg(F.collect_set(F.struct("first", "last", "anchor", "frequent")).alias("runs")))
    same_row = [F.col("b.doc_id").eqNullSafe(F.col("d.doc_id")), F.col("b.tag") == F.col("d.tag")]
    texts = (long_texts.alias("d").join(borders.alias("b"), same_row)
             .select("d.doc_id", "d.tag", "d.text", "b.runs"))

    def make_around():
        def around(rows: dict) -> dict:
            made = {name: [] for name in ("doc_id", "tag", "first", "anchor", "frequent", "around")}
            for doc_id, tag, text, found in zip(*(rows[c] for c in ("doc_id", "tag", "text", "runs"))):
                data = text.encode()
                for run in found:
                    for name, value in zip(made, (doc_id, tag, run["first"], run["anchor"], run["frequent"],
                                                  data[run["first"]:run["last"] + length])):
                        made[name].append(value)
            return made
        return around

    parts = stored(map_pieces(texts, "doc_id long, tag long, first long, anchor long, "
                              "frequent boolean, around binary", make_around), "around")
    size = parts.agg(F.sum(F.octet_length("around"))).first()[0] or 0
    buckets = int(size // (_BLOCK // 2)) + 1
    settled = (parts.where("not frequent")
               .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket"))
               .applyInArrow(lambda group: _settle(group, length),
                             "doc_id long, tag long, first long, last long"))

    def make_hashes():
        def hashes(rows: dict) -> dict:
            made = {name: [] for name in ("doc_id", "tag", "first", "hash")}
            for doc_id, tag, first, text in zip(*(rows[c] for c in ("doc_id", "tag", "first", "around"))):
                found = _window_hashes(text, length)
                made["doc_id"] += [doc_id] * len(found)
                made["tag"].append(np.full(len(found), tag))
                made["first"].append(first + np.arange(len(found)))
                made["hash"].append(found)
            return {k: v if k == "doc_id" else np.concatenate(v) for k, v in made.items()}
        return hashes

    windows = map_pieces(parts.where("frequent").drop("frequent", "anchor"),
                         "doc_id long, tag long, first long, hash long", make_hashes)
    twice = stored(windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "twice")
    counted = windows.join(twice, "hash").select("doc_id", "tag", "first", F.col("first").alias("last"))
    equal = shared.where("equal").select("doc_id", "tag", "first", "last").unionByName(
        marked.where("copies > 1").select("doc_id", "tag", "first", "last"))
    return equal.unionByName(settled).unionByName(counted)


def cut_repeated_bytes(docs: DataFrame, length: int = LENGTH, **options) -> DataFrame:
    """``kept``, the bytes that are left of every row of ``docs`` (doc_id, text).

    Every byte under a ``length``-byte string that also starts elsewhere, in the
    same text or another, is removed; all copies go. Strings are judged on the
    whole texts. Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and
    kept (binary). Null texts count as empty. Rows that repeat an id are
    separate texts, and rows equal in full are copies of each other.
    """
    tagged = text_rows(docs).withColumn("tag", F.xxhash64("text"))
    ranges = (repeated_starts(tagged, length, **options).groupBy("doc_id", "tag")
              .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    joined = (tagged.alias("d").join(ranges.alias("r"), [
        F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")), F.col("d.tag") == F.col("r.tag")], "left")
        .select("d.doc_id", "d.text", "r.ranges"))

    def make():
        def cut(rows: dict) -> dict:
            made = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept")}
            for text, ranges in zip(rows["text"], rows["ranges"]):
                data = text.encode()
                change = np.zeros(len(data) + 1, np.int64)
                if ranges:
                    first, last = np.array([(r["first"], r["last"]) for r in ranges]).T
                    np.add.at(change, first, 1)
                    np.add.at(change, last + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if ranges else data
                for name, value in zip(made, (len(data), len(data) - len(kept), len(_runs(gone)), kept)):
                    made[name].append(value)
            return {"doc_id": rows["doc_id"], **made}
        return cut

    return map_pieces(joined, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", make)


def kept_digests(cut: DataFrame) -> DataFrame:
    """The rows of ``cut_repeated_bytes`` with the SHA-256 of what is kept."""
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
