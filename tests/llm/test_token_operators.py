"""Token ids, bit packing and sequence packing against the tokenizer itself."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationcast.llm.packed_ids import bits_for, document_ids_digest, pack, read_packed, unpack, write_packed
from stationcast.llm.sequence_packing import pack_documents, placement_plan
from stationcast.llm.token_ids import END_ID, encoder, tokenizer_path

# Made up for the test: null, empty, repeated and long texts, ties and a missing id.
ROWS = [(3, "It's a test.\n\nWith  spaces\t and \n lines"), (1, None), (2, ""), (2, "same id"),
        (None, "no id"), (9, "copy"), (10, "copy"), (7, "long word " * 3000), (8, "<|endoftext|> é ½")]


TOKENIZER = Tokenizer.from_file(tokenizer_path())


def expected_ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, END_ID]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in ROWS],
                                 "doc_id long, text string, start int, packed string")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*" \n\t\0  ab.'s1é", "<|endoftext|>"]), max_size=12).map("".join),
                max_size=4))
def test_cached_parts_give_the_tokenizers_ids(texts):
    ids, counts = encoder(tokenizer_path()).encode(texts)
    assert [len(expected_ids(t)) - 1 for t in texts] == counts.tolist()
    assert [i for t in texts for i in expected_ids(t)[:-1]] == ids.tolist()


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 32])
def test_packed_ids_unpack_at_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 501).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == -(-501 * bits // 8)
    assert (unpack(packed, bits, 0, 501) == ids).all()
    assert (unpack(packed, bits, 77, 300) == ids[77:300]).all()
    assert bits_for((1 << bits)) == bits


def test_written_ids_are_read_back_in_order(docs, scratch):
    write_packed(docs, f"{scratch}/ids", block_ids=50)
    found = document_ids_digest(read_packed(docs.sparkSession, f"{scratch}/ids")).collect()
    found.sort(key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 2, 2, 3, 7, 8, 9, 10]
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in found) == sorted(
        (i or 0, len(expected_ids(t)), crc(expected_ids(t))) for i, t in ROWS)
    at = 0
    for row in found:
        assert row.start == at
        at += row.n_tokens


def test_empty_table_writes_no_blocks(docs, scratch):
    write_packed(docs.limit(0), f"{scratch}/none")
    assert document_ids_digest(read_packed(docs.sparkSession, f"{scratch}/none")).count() == 0
    assert pack_documents(docs.limit(0)).count() == 0


def test_pieces_fill_sequences_without_gaps(docs):
    rows = pack_documents(docs, capacity=64).collect()
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(len(expected_ids(t)) for _, t in ROWS)
    assert sum(r.length for r in rows) == total
    assert len(sequences) == -(-total // 64)
    long_one = sorted((r for r in rows if r.doc_id == 7), key=lambda r: r.piece)
    ids = expected_ids(ROWS[7][1])
    assert [r.ids_crc32 for r in long_one] == [crc(ids[r.start:r.start + r.length]) for r in long_one]
    assert all(r.length == 64 for r in long_one[1:])


@pytest.mark.parametrize("plan_pieces", [10**6, 500, 60])
def test_plan_places_every_piece_once_and_wastes_little(plan_pieces):
    lengths = np.random.default_rng(1).integers(1, 101, 5000)
    counts = np.bincount(lengths, minlength=101)
    plan = placement_plan(counts, 100, plan_pieces)
    keys = (plan["length"] << 40) | plan["rank"]
    fill: dict[int, int] = {}
    for length in range(1, 101):
        for rank in range(counts[length]):
            run = np.searchsorted(keys, (length << 40) | rank, side="right") - 1
            assert plan["length"][run] == length
            sequence = int(plan["sequence"][run] + rank - plan["rank"][run])
            fill[sequence] = fill.get(sequence, 0) + length
    assert max(fill.values()) <= 100
    assert len(fill) <= 1.02 * lengths.sum() / 100 + 2


def test_plan_stays_small_when_no_sequence_fills():
    counts = np.zeros(101, np.int64)
    counts[[53, 60]] = 100_000, 77
    plan = placement_plan(counts, 100, 1000)
    assert len(plan["length"]) <= 10_000
    # Each run goes on to the next one of its length, and all have sequences of their own.
    used = []
    for length in (53, 60):
        at = plan["length"] == length
        sizes = np.diff(np.append(plan["rank"][at], counts[length]))
        used += [s + k for s, n in zip(plan["sequence"][at].tolist(), sizes.tolist()) for k in range(n)]
    assert len(used) == len(set(used)) == counts.sum()
