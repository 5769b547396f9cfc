"""Fingerprints with recoverable paragraphs, word divergence of sources, and vector clusters."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.llm import centroid_clustering as clustering
from stationcast.llm import paragraph_sketches as sketches
from stationcast.llm.source_divergence import source_divergence

DOCS = "doc_id long, text string, block int, next_text int"


def paragraphs(draw: random.Random, n: int) -> list[str]:
    return [" ".join(str(draw.random()) for _ in range(3)) for _ in range(n)]


@pytest.mark.parametrize("shared,only_one,only_other", [(5, 0, 0), (0, 0, 0), (40, 3, 2), (10, 60, 45), (0, 900, 700)])
def test_differing_paragraphs_are_recovered(spark, shared, only_one, only_other):
    draw = random.Random(shared + only_one)
    both, one, other = (paragraphs(draw, n) for n in (shared, only_one, only_other))
    texts = ["\n".join(side) for side in (both + one, other + both, one + other)]
    row = (spark.createDataFrame([texts], "one string, other string, apart string")
           .select(*[sketches.paragraph_digests(F.col(c)).alias(c) for c in ("one", "other", "apart")])
           .select("apart", sketches.differing_digests(F.col("one"), F.col("other")).alias("found"),
                   sketches.likeness(F.col("one"), F.col("other")).alias("likeness")).first())
    assert sorted(row.found) == sorted(row.apart)
    total = 2 * shared + only_one + only_other
    assert row.likeness == pytest.approx(2 * shared / total if total else 1.0)


def test_sketches_that_get_stuck_are_retried(spark):
    row = (spark.range(1).select(F.expr("transform(sequence(1, 100), x -> xxhash64(x))").alias("d"))
           .select(F.transform("d", sketches._checked).alias("d"))
           .select(sketches._difference(F.col("d"), F.array().cast("array<bigint>"), 0).alias("first"),
                   F.size(sketches.differing_digests(F.col("d"), F.array().cast("array<bigint>"))).alias("all")).first())
    assert row.first is None and row.all == 100


def test_every_text_meets_the_next_one(spark):
    # Ids in several blocks with gaps, a repeated row, rows without id or text, and clashing names.
    ids = [*range(0, 600, 3), 5000, 2**40, 2**40 + 1, -7]
    rows = [(i, f"text {i} é" * (i % 5), 1, 2) for i in ids] + [(3, "text 3 é" * 3, 1, 2), (None, "alone", 1, 2)]
    docs = spark.createDataFrame(rows + [(601, None, 1, 2)], DOCS)
    found = sketches.compare_with_edits(docs.repartition(5)).collect()
    order = sorted((i, t or "") for i, t, *_ in rows + [(601, None, 1, 2)] if i is not None)
    expected = []
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        expected.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    expected.append((None, 5, hashlib.sha256(b"alo").hexdigest()))
    key = lambda r: (r[0] is None, r)
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in found), key=key) == sorted(expected, key=key)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert len({r.fingerprint for r in found if r.doc_id == 3}) == 1
    assert sketches.compare_with_edits(docs.limit(0)).count() == 0


def compared_sources(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    """The same report, term by term."""
    lower = {c: c + 32 for c in range(65, 91)}
    in_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        in_docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    for (lang, source), own in counts.items():
        kept = {t for t, n in in_docs[lang].items() if n >= min_docs}

        def shares(of: Counter) -> dict:
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 1) // (total + len(kept)) for t in kept}

        p, whole = shares(own), Counter()
        others = {s: shares(c) for (at, s), c in counts.items() if at == lang and s != source}
        for (at, _), c in counts.items():
            whole.update(c if at == lang else ())
        q = shares(whole)
        pairs = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in kept), s) for s, o in others.items()]
        over = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if own[t] and p[t] > q[t]]
        for part, items in (("pair", pairs), ("term", sorted(over, key=lambda x: (x[0], x[1].encode()))[:top])):
            found |= {(lang, source, part, item, -value, rank) for rank, (value, item)
                      in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode())), 1)}
    return found


def test_sources_compare_as_term_by_term(spark):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "abcdéÉZ" for b in "xyzß"]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "s3", None]),
             " ".join(draw.choice(words[:draw.randint(1, len(words))]) for _ in range(draw.randint(0, 60))))
            for _ in range(120)]
    rows += [("en", "quiet", "12 34 -- _"), ("en", "none", None), ("xx", "s1", "one two"), ("xx", "s2", ""), rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("n", F.lit("x"))
    got = {tuple(r) for r in source_divergence(docs, top_terms=9).collect()}
    assert got == compared_sources(rows, 3, 9)
    assert source_divergence(docs.limit(0)).count() == 0


def clustered(rows: list[tuple], components: int, k: int, rounds: int) -> list[tuple]:
    """The same clusters by comparing every vector with every centroid."""
    kept = [(i, [math.floor(1024 * int(x)) if abs(x) > 2**53 else math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]
    for last in [False] * rounds + [True]:
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]
        if not last:
            for n in range(len(centroids)):
                own = [v for (_, v), (_, at) in zip(kept, near) if at == n]
                centroids[n] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[n]
    most = 2**63 - 1
    sums = Counter()
    for distance, n in near:
        sums[n] += distance
    return sorted((i, n, min(d, most), min(sums[n], most), min(sum(sums.values()), most),
                   hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for (i, _), (d, n) in zip(kept, near))


@pytest.mark.parametrize("large", [False, True])
def test_clusters_match_all_comparisons(spark, large):
    draw = np.random.default_rng(7)
    rows = [(i, [float(x) for x in draw.normal(size=6) + 4 * (i % 3)]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # many copies of one vector
    rows += [(2000, None), (2001, [1.0]), (2002, [float("nan")] * 6), (2003, [None] * 6), (5, rows[5][1])]
    if large:
        rows += [(3000, [1e300, -1e300, 0.0, 0.5, 1.0, 2.0**60]), (3001, [3e5] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    got = clustering.cluster_vectors(table.repartition(4), components=6, k=5, rounds=4)
    assert sorted(map(tuple, got.collect())) == clustered(rows, 6, 5, 4)


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.5])], "vec_id long, embedding array<double>")
    found = clustering.cluster_vectors(table, components=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0)]
    assert clustering.cluster_vectors(table.limit(0), components=2).count() == 0


def test_boxes_leave_few_candidates_for_separate_groups(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(size=8) / 9 + 3 * ((i % 4) >> np.arange(8) & 1)]) for i in range(4000)]
    vectors = clustering._usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                 "vec_id", "embedding", 8)
    blocks = clustering.zone_map(vectors, 8).collect()
    centroids = np.array([[3072.0 * (g >> d & 1) for d in range(8)] for g in range(4)])
    left = [len(clustering.candidates(*(clustering.whole_numbers(np.frombuffer(side)) for side in (b.low, b.high)),
                                      centroids)) for b in blocks]
    assert sum(len(b.ids) for b in blocks) == 4000 and np.mean(left) < 2


def test_neighbours_on_the_curve_touch():
    grid = np.array([[x, y] for x in range(8) for y in range(8)], float)
    places = clustering.curve_keys(grid, 3)
    path = grid[np.argsort([int.from_bytes(p) for p in places])]
    assert len(set(places)) == 64 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
