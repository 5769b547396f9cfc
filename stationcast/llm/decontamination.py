"""Find benchmark texts inside documents by greedy string tiling.

Runs of ``min_match`` equal words seed the matches of a document with a
benchmark item. The longest match that overlaps no earlier one is marked
again and again until none of ``min_match`` words is left. The share of the
item's words under marks is its coverage, which reordered or interrupted
passages keep high.

The benchmark is the stated side: it is held in blocks of bounded size, and
each block meets every document where that document lies, so no document is
shuffled and no frequent word or passage gathers in one task.
"""

from __future__ import annotations

import heapq
import re
from functools import reduce
from itertools import compress

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import map_pieces, text_rows

MIN_MATCH = 5
MIN_COVERAGE = 0.8
#: Benchmark text that one pass over the documents holds in memory.
BLOCK_CHARS = 16_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return _WORD.findall(text.lower())


def window_hashes(numbers: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``width`` word numbers."""
    count = max(0, len(numbers) - width + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(width):
        hashes = hashes * _BASE + numbers[k:k + count].astype(np.uint64)
    return hashes


def tile(item: np.ndarray, document: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in document, words), longest first.

    Both texts are arrays of word numbers. No word of either side lies under
    two tiles; of equally long matches the earliest is marked first.
    """
    own = window_hashes(item, min_match)
    there = window_hashes(document, min_match)
    order = np.argsort(own, kind="stable")
    low, high = (np.searchsorted(own[order], there, side) for side in ("left", "right"))
    at = np.repeat(np.arange(len(there)), high - low)
    within = np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    starts = order[np.repeat(low, high - low) + within]
    # Seeds that follow each other on one diagonal belong to one match.
    turn = np.lexsort((starts, at - starts))
    starts, at = starts[turn], at[turn]
    breaks = np.flatnonzero((np.diff(at - starts) != 0) | (np.diff(starts) != 1)) + 1
    first = np.concatenate([[0], breaks]).astype(int) if len(at) else np.zeros(0, int)
    sizes = np.diff(np.concatenate([first, [len(at)]])) + min_match - 1
    waiting = [(-int(n), int(starts[k]), int(at[k])) for k, n in zip(first, sizes)]
    heapq.heapify(waiting)
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(document), bool)
    tiles = []
    while waiting:
        size, i, d = heapq.heappop(waiting)
        free = free_item[i:i - size] & free_doc[d:d - size]
        if free.all():
            free_item[i:i - size] = free_doc[d:d - size] = False
            tiles.append((i, d, -size))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for begin, end in edges.reshape(-1, 2).tolist():
            if end - begin >= min_match:
                heapq.heappush(waiting, (begin - end, i + begin, d + begin))
    return tiles


class _Block:
    """Benchmark items with the seeds that lead to them."""

    def __init__(self, items: list[tuple[int, str]], min_match: int):
        self.vocabulary: dict[str, int] = {}
        self.ids, self.words = [], []
        number = self.vocabulary
        for item_id, text in items:
            words = words_of(text)
            if words:
                self.ids.append(item_id)
                self.words.append(np.array([number.setdefault(w, len(number) + 1) for w in words]))
        # Shorter items match as a whole.
        self.width = np.array([min(min_match, len(w)) for w in self.words], np.int64)
        self.seeds = {}
        for width in set(self.width.tolist()):
            chosen = np.flatnonzero(self.width == width)
            hashes = [np.unique(window_hashes(self.words[k], width)) for k in chosen]
            flat = np.concatenate(hashes)
            order = np.argsort(flat, kind="stable")
            self.seeds[width] = (flat[order], np.repeat(chosen, [len(h) for h in hashes])[order])

    def matches(self, text: str, min_coverage: float):
        """(item id, words of the item under tiles, words of the item, tiles)."""
        found = map(self.vocabulary.get, words_of(text))
        # Words that no item has can't match; zero stands for them.
        document = np.array([n or 0 for n in found], np.int64)
        for width, (seeds, owners) in self.seeds.items():
            hashes = window_hashes(document, width)
            if width > 0:
                known = np.convolve(document > 0, np.ones(width, int), "valid") == width if len(hashes) else []
                hashes = np.unique(hashes[known]) if len(hashes) else hashes
            low, high = (np.searchsorted(seeds, hashes, side) for side in ("left", "right"))
            hit = np.flatnonzero(high > low)
            if not len(hit):
                continue
            items, count = np.unique(np.concatenate([owners[low[h]:high[h]] for h in hit]),
                                     return_counts=True)
            for item, seeds_met in zip(items.tolist(), count.tolist()):
                words = self.words[item]
                repeats = len(words) - width + 1 - len(np.unique(window_hashes(words, width)))
                if (seeds_met + repeats) * width < min_coverage * len(words):
                    continue  # even apart from each other, the seeds cover too little
                tiles = tile(words, document, width)
                covered = sum(n for _, _, n in tiles)
                if covered >= min_coverage * len(words):
                    yield self.ids[item], covered, len(words), len(tiles)


def _blocks(benchmark: DataFrame, block_chars: int) -> list[Broadcast]:
    """The benchmark's items in blocks of about ``block_chars`` characters."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = int(size // block_chars) + 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    share = benchmark.sparkSession.sparkContext.broadcast
    return [share([(r.item_id, r.text) for r in items.where(number == k).collect()]) for k in range(count)]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                      min_coverage: float = MIN_COVERAGE,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Pairs of documents (doc_id, text) and benchmark items (item_id, text)
    whose coverage is ``min_coverage`` or more.

    Returns doc_id, item_id, matched_words, item_words, n_tiles and coverage. Texts
    that are null or hold no words match nothing; items shorter than
    ``min_match`` words match as a whole. Repeated rows are matched each.
    """
    texts = text_rows(docs)

    def against(items: Broadcast) -> DataFrame:
        def make():
            block = _Block(items.value, min_match)

            def match(rows: dict) -> dict:
                found = [(doc_id, *m) for doc_id, text in zip(rows["doc_id"], rows["text"])
                         for m in block.matches(text, min_coverage)]
                columns = zip(*found) if found else [[]] * 5
                return dict(zip(("doc_id", "item_id", "matched_words", "item_words", "n_tiles"), columns))
            return match

        return map_pieces(texts, "doc_id long, item_id long, matched_words long, item_words long, "
                          "n_tiles long", make)

    found = reduce(DataFrame.unionByName, map(against, _blocks(benchmark, block_chars)))
    return found.withColumn("coverage", F.col("matched_words") / F.col("item_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                      min_coverage: float = MIN_COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` whose text covers no benchmark item, all columns kept."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def pass_by(left: DataFrame, items: Broadcast) -> DataFrame:
        def make():
            block = _Block(items.value, min_match)

            def clean(rows: dict) -> dict:
                keep = [not text or next(block.matches(text, min_coverage), None) is None
                        for text in rows["text"]]
                return {name: list(compress(values, keep)) for name, values in rows.items()}
            return clean

        return map_pieces(left, fields, make)

    return reduce(pass_by, _blocks(benchmark, block_chars), docs)
