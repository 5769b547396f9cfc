"""Token ids written with a fixed number of bits each.

``write_packed`` encodes documents in ascending order of their id, appends an
end id to each and writes the stream of ids as a Parquet table of blocks. A
block holds whole documents, about ``block_ids`` ids, in one binary value:
id k of a block starts at bit ``k * bits``, lowest bit first. Each block names
its position in the stream, so a reader can pick the blocks that cover a
range and unpack only the ids it wants.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.batches import map_pieces, text_rows
from stationcast.llm.token_ids import END_ID, VOCABULARY, encoder, tokenizer_path

BLOCK_IDS = 1 << 18
BLOCK_SCHEMA = ("part int, part_start long, bits int, n_ids long, "
                "doc_ids array<bigint>, doc_lengths array<bigint>, packed binary")


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    parts = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(parts.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; reads only the bytes they cover."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", stop - start,
                             start * bits // 8).astype(np.uint32)
    first = start * bits // 8
    cover = np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - first, first)
    flat = np.unpackbits(cover, bitorder="little")[start * bits - first * 8:]
    each = flat[:(stop - start) * bits].reshape(-1, bits).astype(np.uint32)
    return (each << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def write_packed(docs: DataFrame, path: str, tokenizer: str | None = None,
                 block_ids: int = BLOCK_IDS, vocabulary: int = VOCABULARY) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``path``.

    Documents without an id come first; those that share an id follow each
    other, ordered by their texts' hashes. A null text counts as empty and
    yields the end id alone. An empty table writes a table without blocks.
    """
    file, bits = tokenizer_path(tokenizer), bits_for(vocabulary)
    rows = text_rows(docs).withColumn("tie", F.xxhash64("text"))
    ordered = (rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text"))

    def make():
        encode = encoder(file).encode
        part, start = TaskContext.get().partitionId(), 0

        def blocks(rows: dict) -> dict:
            nonlocal start
            ids, counts = encode(rows["text"])
            stream = np.insert(ids, np.cumsum(counts), END_ID)
            lengths = counts + 1
            ends = np.cumsum(lengths)
            # A block closes with the document that fills it.
            cuts = np.flatnonzero(np.diff(ends // block_ids, append=-1)) + 1
            made = {name: [] for name in ("part", "part_start", "bits", "n_ids",
                                          "doc_ids", "doc_lengths", "packed")}
            first_row = first_id = 0
            for row in cuts.tolist():
                last_id = int(ends[row - 1])
                for name, value in (("part", part), ("part_start", start), ("bits", bits),
                                    ("n_ids", last_id - first_id),
                                    ("doc_ids", rows["doc_id"][first_row:row]),
                                    ("doc_lengths", lengths[first_row:row].tolist()),
                                    ("packed", pack(stream[first_id:last_id], bits))):
                    made[name].append(value)
                start += last_id - first_id
                first_row, first_id = row, last_id
            return made

        return blocks

    map_pieces(ordered, BLOCK_SCHEMA, make).write.parquet(path)


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """The blocks below ``path``, with their ``start`` in the whole stream."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each task that wrote: few, whatever the table holds.
    sizes = sorted((r.part, r.n) for r in
                   blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    before, total = [], 0
    for part, n in sizes:
        before.append((part, total))
        total += n
    starts = spark.createDataFrame(before, "part int, before long")
    return (blocks.join(F.broadcast(starts), "part")
            .withColumn("start", F.col("before") + F.col("part_start")).drop("before", "part_start"))


def document_ids_digest(blocks: DataFrame) -> DataFrame:
    """Unpack every document: its place in the stream and its ids' crc32."""

    def make():
        def digests(rows: dict) -> dict:
            doc_ids, starts, lengths, crcs = [], [], [], []
            for start, bits, docs, sizes, packed in zip(
                    rows["start"], rows["bits"], rows["doc_ids"], rows["doc_lengths"], rows["packed"]):
                ids = unpack(packed, bits, 0, sum(sizes)).astype("<u4")
                at = 0
                for doc_id, size in zip(docs, sizes):
                    doc_ids.append(doc_id)
                    starts.append(start + at)
                    lengths.append(size)
                    crcs.append(zlib.crc32(ids[at:at + size]))
                    at += size
            return {"doc_id": doc_ids, "start": pa.array(starts, pa.int64()),
                    "n_tokens": lengths, "ids_crc32": crcs}

        return digests

    return map_pieces(blocks.select("start", "bits", "doc_ids", "doc_lengths", "packed"),
                      "doc_id long, start long, n_tokens long, ids_crc32 long", make)
