"""Remove passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text; its register is as wide as the
window it remembers. A word starts a new chunk where the hash before it is
smaller than at the ``reach`` words on either side, so chunk borders depend on
nearby text alone and words inserted elsewhere don't move them. Equal chunks
get equal digests, and so do equal runs of neighbouring chunks. A run of
``min_words`` words or more that a document with a smaller id holds too is
removed, as are shorter texts that repeat whole; other short repeats, such as
common phrases, stay, however many of them a text is made of.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import free_name, map_pieces, stored

REACH = 2
MIN_WORDS = 25

_FACTOR = 0x9E3779B97F4A7C17
_FACTORS = np.array([[_FACTOR], [pow(_FACTOR, -1, 1 << 64)]], np.uint64)
_GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256).astype(np.uint16)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the bytes up to each position: h = 2 h + gear[byte], in 16 bits."""
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << np.uint16(width)
    return hashes


def chunk_bounds(data: np.ndarray, reach: int = REACH) -> tuple[np.ndarray, np.ndarray]:
    """Byte bounds of the chunks of a text, and the number of words in each."""
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.array([0, len(data)]), np.zeros(1, np.int64)
    # The hash over a word and what precedes it decides about a cut after it.
    ends = np.concatenate([starts[1:], [len(data)]])
    value = gear_hashes(data)[ends - 1].astype(np.int64)
    lowest = np.ones(len(value), bool)
    for step in range(1, reach + 1):
        lowest[step:] &= value[step:] < value[:-step]
        lowest[:-step] &= value[:-step] <= value[step:]
    lowest[-1] = False
    cuts = np.flatnonzero(lowest) + 1
    bounds = np.concatenate([[0], starts[cuts], [len(data)]])
    return bounds, np.diff(np.concatenate([[0], cuts, [len(starts)]]))


def chunk_digests(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """A digest of each chunk, white space at its end aside."""
    edges = bounds.tolist()
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(data[a:b].rstrip()) for a, b in zip(edges, edges[1:])],
                    np.uint64).view(np.int64)


def chunk_runs(digests: np.ndarray, words: np.ndarray,
               min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First chunk, end and digest of the runs to compare, in order of their place.

    From each chunk on, and up to each chunk, the shortest run of ``min_words``
    words, so that the runs inside a longer passage cover all of its chunks. A
    text with fewer words is one run, which only equals another such text.
    """
    size = len(digests)
    upto = np.concatenate([[0], np.cumsum(words)])
    if upto[-1] < min_words:
        begins, ends = np.array([0]), np.array([size])
    else:
        first = np.flatnonzero(upto + min_words <= upto[-1])
        last = np.flatnonzero(upto >= min_words)
        begins = np.concatenate([first, np.searchsorted(upto, upto[last] - min_words, "right") - 1])
        ends = np.concatenate([np.searchsorted(upto, upto[first] + min_words), last])
        begins, ends = np.divmod(np.unique(begins * (size + 1) + ends), size + 1)
    # Sum of digest * factor^place, moved to place 0 by the inverse factor, in 64 bits.
    powers = np.repeat(_FACTORS, size + 1, axis=1)
    powers[:, 0] = 1
    powers = np.cumprod(powers, axis=1, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digests.view(np.uint64) * powers[0, :-1])])
    return begins, ends, ((sums[ends] - sums[begins]) * powers[1, begins]).view(np.int64)


def _text_runs(data: bytes, reach: int, min_words: int) -> tuple[np.ndarray, ...]:
    """Chunk bounds, words of each chunk, and the text's ``chunk_runs``."""
    bounds, words = chunk_bounds(np.frombuffer(data, np.uint8), reach)
    return bounds, words, *chunk_runs(chunk_digests(data, bounds), words, min_words)


def _without_repeats(text: str, earlier: np.ndarray, reach: int, min_words: int) -> tuple[str, int]:
    data = text.encode()
    bounds, words, begins, ends, digests = _text_runs(data, reach, min_words)
    # Of runs that repeat within the text, the first stays.
    repeated = np.ones(len(digests), bool)
    repeated[np.unique(digests, return_index=True)[1]] = False
    if len(earlier):
        repeated |= np.isin(digests, earlier)
    if not repeated.any():
        return text, 0
    size = len(words) + 1
    gone = np.cumsum(np.bincount(begins[repeated], minlength=size)
                     - np.bincount(ends[repeated], minlength=size)) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False))
    kept, at = [], 0
    for begin, end in edges.reshape(-1, 2):
        kept.append(data[at:bounds[begin]])
        at = int(bounds[end])
    kept.append(data[at:])
    return b"".join(kept).decode(), int(words[gone[:-1]].sum())


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             reach: int = REACH, min_words: int = MIN_WORDS,
                             removed_column: str = "removed_words") -> DataFrame:
    """``docs`` with later copies of repeated passages cut from their text.

    A passage is ``min_words`` words or more that stand together in both places.

    Every row stays, perhaps with an empty text, and ``removed_column`` counts
    the words cut. Rows that share an id (or have none) count as one document:
    only what a smaller id holds, or what repeats within a row, is cut from
    them. Null texts stay null. Other columns are untouched.
    """
    owner = F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1))
    texts = docs.where(F.length(text_column) > 0).select(
        owner.alias("owner"), F.col(text_column).cast("string").alias("text"))

    def make():
        def runs(rows: dict) -> dict:
            owners, found = [], []
            for row_owner, text in zip(rows["owner"], rows["text"]):
                digests = np.unique(_text_runs(text.encode(), reach, min_words)[-1])
                found.append(digests)
                owners.append(np.full(len(digests), row_owner))
            return {"digest": np.concatenate(found), "owner": np.concatenate(owners)}
        return runs

    held = stored(map_pieces(texts, "digest long, owner long", make), "runs")
    # Stored, so that Spark can split the join where one run has a large share of the rows.
    shared = stored(held.groupBy("digest").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
                    .where("first < last").select("digest", "first"), "shared-runs")
    earlier = (held.join(shared, "digest").where("owner > first")
               .groupBy("owner").agg(F.collect_set("digest").alias("digests")))
    key, list_column = free_name(docs, "owner"), free_name(docs, "digests")
    joined = (docs.drop(removed_column).withColumn(key, owner)
              .join(earlier.select(F.col("owner").alias(key), F.col("digests").alias(list_column)),
                    key, "left"))
    kept = [c for c in docs.columns if c != removed_column]
    fields = ", ".join(f"`{c}` {joined.schema[c].dataType.simpleString()}" for c in kept)

    def make_cut():
        def cut(rows: dict) -> dict:
            texts, removed = [], []
            for text, digests in zip(rows[text_column], rows[list_column]):
                if text:
                    text, n = _without_repeats(text, np.array(digests or [], np.int64), reach, min_words)
                else:
                    n = 0
                texts.append(text)
                removed.append(n)
            return {**rows, text_column: texts, removed_column: removed}
        return cut

    return map_pieces(joined.select(*kept, list_column), f"{fields}, `{removed_column}` long", make_cut)
