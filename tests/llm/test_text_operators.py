"""Operators on texts against brute force, held-out accuracy or planted cases."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stationcast.llm import class_ngrams, repeated_bytes
from stationcast.llm.batches import stored_for_now, text_rows
from stationcast.llm.chunk_dedup import chunk_runs, remove_repeated_passages
from stationcast.llm.class_ngrams import exchange_classes, fit_class_model, score_texts, spelling
from stationcast.llm.components import connected_components
from stationcast.llm.decontamination import benchmark_matches, without_benchmark
from stationcast.llm.simhash import VantageTree, near_duplicates, one_of_each_group
from stationcast.llm.toxicity import fit_toxicity, score_toxicity


def prose(seed: int, words: int) -> str:
    """Made-up words, different for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8)))
                    for _ in range(words))


# Made up for the test: odd rows that every operator must take.
ODD = [(900, None), (901, ""), (902, "   "), (None, "text without an id"), (903, "same"), (903, "same"),
       (904, "x" * 5000), (905, "same")]
SCHEMA = "doc_id long, text string, owner string, digests int"


def table(spark, rows):
    """Documents with more columns, whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "o", 1) for i, t in rows], SCHEMA)


def test_class_model_scores(spark):
    rows = [(i, prose(i % 40, 60)) for i in range(80)] + ODD
    learnt, scored = table(spark, rows), table(spark, rows + [(1000, "never seen words")])
    model = fit_class_model(text_rows(learnt), known_share=0.002)
    split = lambda text: [*(text or "").encode().lower().split(), b" "]
    counts = Counter(w for _, t in rows for w in split(t))
    tokens, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (tokens, distinct)
    found = sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6))
                   for r in score_texts(scored, model).collect())
    assert found == sorted(
        (i or -1, len(split(t)), sum(counts[w] > 0 for w in split(t)),
         round(sum(math.log10((counts[w] + 1) / (tokens + distinct + 1)) for w in split(t)), 6))
        for i, t in [*rows, (1000, "never seen words")])
    empty = fit_class_model(text_rows(learnt.limit(0)))
    assert score_texts(scored, empty).where("n_known = 0 and base_score = 0 and score <= 0").count() == 89


def test_table_for_now_is_deleted_after_its_block(spark):
    with stored_for_now(spark.range(5), "numbers") as numbers:
        folder = Path(urlparse(numbers.inputFiles()[0]).path).parent
        assert numbers.count() == 5 and folder.exists()
    assert not folder.exists() and folder.parent.exists()


def test_class_model_shares_no_more_than_one(spark):
    # Made-up texts of short words; every word of up to three of their letters is then scored.
    draw = random.Random(8)
    short = ["".join(w) for k in (1, 2, 3) for w in itertools.product("abcdefgh", repeat=k)]
    seen = draw.sample(short, 150)
    learnt = table(spark, [(i, " ".join(draw.choices(seen, range(150, 0, -1), k=40))) for i in range(50)])
    for known_share in (1e-6, 0.01):
        model = fit_class_model(text_rows(learnt), 8, 0.01, known_share)
        assert np.allclose((10 ** model.follows).sum(1), 1)
        scores = {r.text: r.score for r in score_texts(table(spark, list(enumerate(short))), model)
                  .join(table(spark, list(enumerate(short))), "doc_id").collect()}
        of = {bytes(r.word).decode(): r["class"] for r in model.words.collect()}
        end = of["\n"]
        within = np.zeros(len(model.mass))
        within[end] = last = 10 ** (math.log10(50) - math.log10(model.mass[end]))
        for word, score in scores.items():
            group = of.get(word, model.spelled[spelling(word.encode())])
            within[group] += 10 ** (score - model.follows[end, group] - model.follows[group, end]) / last
        assert within.max() <= 1 + 1e-9 and within.max() > 0.8


def test_exchange_joins_words_with_equal_company():
    # Words 0 to 4 precede words 5 to 9 and the other way round.
    pairs = np.zeros((10, 10))
    pairs[:5, 5:] = pairs[5:, :5] = 10
    member = exchange_classes(pairs, 2)
    assert len(set(member[:5])) == len(set(member[5:])) == 1 and member[0] != member[5]


def test_rare_words_join_the_class_of_their_company(spark):
    # Made-up nouns and verbs take turns; none is frequent, and their spelling tells nothing.
    draw = random.Random(4)
    nouns, verbs = (sorted({prose(k, 1) + prose(k + 5000, 1) for k in range(a, a + 300)}) for a in (0, 1000))
    verbs = [w for w in verbs if w not in nouns]
    rows = [(i, " ".join(f"the {draw.choice(nouns)} will {draw.choice(verbs)}" for _ in range(50)))
            for i in range(100)]
    for known_share in (1e-6, 0.01):
        model = fit_class_model(text_rows(table(spark, rows)), 8, 0.01, known_share)
        of = {bytes(r.word).decode(): r["class"] for r in model.words.collect()}
        first, second = ({of[w] for w in group if w in of} for group in (nouns, verbs))
        assert not first & second
        assert model.words.agg(F.sum("n")).first()[0] == model.tokens


def test_company_is_given_in_small_batches(monkeypatch):
    # A count of more than a number's bits hold is made up of several.
    monkeypatch.setattr(class_ngrams, "_MOST_TIMES", 1000)
    words, width = 20_000, 128
    draw = np.random.default_rng(5)
    codes = [np.minimum(draw.integers(0, 2 * words * width, 400_000), words * width - 1) for _ in range(2)]
    names = [str(k).encode() for k in range(words)]
    batches = list(class_ngrams.company_rows([class_ngrams.company_counts(c) for c in codes], names, width))
    assert len(batches) > 1 and max(b.nbytes for b in batches) < 4 << 20
    found = np.zeros(words * width, np.int64)
    for batch in batches:
        for word, company in zip(batch["word"].to_pylist(), batch["company"].to_pylist()):
            times, code = np.divmod(np.frombuffer(company, "<i8"), width)
            np.add.at(found, int(word) * width + code, times)
    assert (found == np.bincount(np.concatenate(codes), minlength=words * width)).all()


@pytest.mark.parametrize("together,block", [(20_000, 1 << 21), (2, 1 << 21), (20_000, 100)])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, together, block):
    monkeypatch.setattr(repeated_bytes, "_BLOCK", block)
    shared, length = prose(1, 30), 60
    rows = [(i, f"{prose(i + 10, 9)} {shared[i:]} é{prose(i + 50, 20)}") for i in range(12)] + ODD
    texts = [(t or "").encode() for _, t in rows]
    starts = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text) + 2, int)
        for k in range(len(text) - length + 1):
            if starts[text[k:k + length]] > 1:
                gone[k + 1:k + length + 1] = 1
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        expected.append((doc_id or -1, len(text), len(text) - len(kept), int((np.diff(gone) == 1).sum()),
                         hashlib.sha256(kept).hexdigest()))
    cut = repeated_bytes.cut_repeated_bytes(table(spark, rows), length, anchor=16, most_together=together)
    found = [(r[0] or -1, *r[1:]) for r in repeated_bytes.kept_digests(cut).collect()]
    assert sorted(found) == sorted(expected)


def simhash_by_hand(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rows = [(i, prose(i, 200)) for i in range(30)]
    rows += [(100 + i, f"{prose(i % 10, 200)} {prose(i + 500, 1)}") for i in range(60)] + ODD
    marks = [simhash_by_hand(t) for _, t in rows]
    groups = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 2 and groups[a] != groups[b]:
                old, new = groups[a], groups[b]
                groups = [new if g == old else g for g in groups]
    lowest = {g: min((i for (i, _), h in zip(rows, groups) if h == g and i is not None), default=None)
              for g in groups}
    found = near_duplicates(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter(
        (i, f"{m:016x}", lowest[g]) for (i, _), m, g in zip(rows, marks, groups))
    kept = one_of_each_group(table(spark, rows))
    assert kept.count() == len(set(groups)) and kept.columns == ["doc_id", "text", "owner", "digests"]


def test_every_close_pair_meets_in_a_leaf():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 400).astype(np.uint64)
    near = base ^ (np.uint64(1) << draw.integers(0, 64, 400).astype(np.uint64))
    at, leaf = VantageTree(base, 5).leaves(np.concatenate([base, near]), 2)
    visits = [set() for _ in range(800)]
    for k, where in zip(at, leaf):
        visits[k].add(where)
    assert all(visits[k] & visits[k + 400] for k in range(400))


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(0, 20)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[k] for k in range(21)}) == 1 == len({found[k] for k in range(100, 130)})
    assert found[0] != found[100]


def test_later_copies_of_passages_go(spark):
    passage = prose(1, 60)
    rows = [(i, f"{prose(i + 10, 40)} {passage} {prose(i + 50, 40)}") for i in range(5)]
    rows += [(i + 20, f"{prose(i + 90, 50)} a short common phrase {prose(i + 120, 50)}") for i in range(5)] + ODD
    found = remove_repeated_passages(table(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = {r.doc_id: r.text for r in found}
    assert texts[0] == rows[0][1] and texts[900] is None and texts[905] == ""
    middle = " ".join(passage.split()[20:45])
    for i in range(1, 5):
        assert middle not in texts[i] and prose(i + 10, 30) in texts[i]
        assert texts[i + 20] == rows[i + 5][1]


def test_text_found_elsewhere_only_in_parts_stays(spark):
    parts = [prose(k, 12) for k in range(20)]
    rows = [(k, f"{prose(k + 50, 30)} {part} {prose(k + 80, 30)}") for k, part in enumerate(parts)]
    short = [prose(200, 70).split()[:n] for n in range(1, 15)]
    rows += [(30, prose(200, 70)), (31, " ".join(parts[::-1]))]
    rows += [(40 + k, " ".join(words)) for k, words in enumerate(short)]
    found = remove_repeated_passages(table(spark, rows)).collect()
    assert {r.doc_id: (r.text, r.removed_words) for r in found} == {i: (t, 0) for i, t in rows}


def test_runs_cover_every_chunk_of_a_copy():
    draw = np.random.default_rng(5)
    for _ in range(200):
        words = draw.integers(1, 12, draw.integers(5, 30))
        digests = draw.integers(-1 << 63, 1 << 63, len(words))
        begins, ends, found = chunk_runs(digests, words, 25)
        longer = np.concatenate([digests[:3], digests, digests[:2]]), np.concatenate([words[:3], words, words[:2]])
        assert np.isin(found, chunk_runs(*longer, 25)[2]).all() or words.sum() < 25
        assert {k for b, e in zip(begins, ends) for k in range(b, e)} == set(range(len(words)))
        assert all(words[b:e].sum() >= 25 for b, e in zip(begins, ends)) or words.sum() < 25


def test_reordered_benchmark_text_is_found(spark):
    words = prose(1, 40).split()
    swapped = " ".join(words[20:] + ["between"] + words[:20])
    rows = [(1, f"{prose(5, 30)} {' '.join(words)} end"), (2, swapped), (3, " ".join(words[:20])),
            (4, prose(9, 300)), *ODD]
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, ""), (10, prose(77, 30))],
                                  "item_id long, text string")
    for block_chars in (10**6, 100):
        found = benchmark_matches(table(spark, rows), items, block_chars=block_chars).collect()
        assert sorted((r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in found) == [
            (1, 7, 1, 1.0), (2, 7, 2, 1.0)]
        assert without_benchmark(table(spark, rows), items, block_chars=block_chars).count() == len(rows) - 2


def test_toxicity_learns_words_and_their_beginnings(spark):
    # The marked words are made up; the held-out half uses endings not learnt.
    rows = [(i, f"{prose(i, 50)} {'zorgl' + prose(i + 900, 1) if i % 4 == 0 else ''} {prose(i + 300, 50)}")
            for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    docs = table(spark, rows + ODD)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    assert scored.columns == [*docs.columns, "score"] and scored.count() == len(rows) + len(ODD)
    held_out = scored.where("doc_id between 200 and 399").withColumn("right", (F.col("score") >= 0.5)
                                                                     == (F.col("doc_id") % 4 == 0))
    assert held_out.where("right").count() >= 195
    unlearnt = score_toxicity(docs, fit_toxicity(docs, labels.limit(0)))
    assert unlearnt.where("score = 0.5").count() == len(rows) + len(ODD)
