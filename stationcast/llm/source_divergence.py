"""How far the sources of a corpus differ in their words.

Terms are counted for each language and source. A source's smoothed share of a
term is compared with another source's share, or the language's, by the
chi-square like figure floor((p - q)^2 / q) in whole numbers.

Summed over all terms, that figure depends only on how many terms have count a
in one source and count b in the other. These joint cells come from bitmaps: for
each source and count, a set of bits marks the terms with this count; ANDing two
sets and counting bits gives a cell. Terms that a source lacks need no bitmap:
they are the complement of its others.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.batches import pieces, stored

# Shares are whole numbers of billionths, plus one.
SHARE_UNIT = 1_000_000_000
# Different (source, term) counts that a task holds before it hands them on.
HELD_COUNTS = 500_000
# Terms of a block of bitmaps: many for rare terms, whose counts are few and small.
MOST_TERMS, FEWEST_TERMS = 14, 7
# Tasks over which the terms of one frequency are spread, at most, to learn their number.
SIZE_PARTS = 256
# Words of 64 bits that are ANDed at once.
_AT_ONCE = 1 << 20

_SEPARATORS = [b for b in range(128) if not chr(b).isalpha()]
_TO_TERMS = bytes.maketrans(bytes(_SEPARATORS), b" " * len(_SEPARATORS))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters in UTF-8 text, with A-Z in lower case."""
    return text.lower().translate(_TO_TERMS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and n_docs from columns lang, source and text."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()),
                        ("n", pa.int64()), ("n_docs", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, in_docs) in held.items():
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                     pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64()),
                     pa.array([in_docs[t] for t in counts], pa.int64())], schema=schema)
            held.clear()

        for batch in batches:
            for piece in pieces(batch):
                for lang, source, text in zip(*(column.to_pylist() for column in piece.columns)):
                    terms = terms_of(text)
                    counts, in_docs = held[lang, source]
                    counts.update(terms)
                    in_docs.update(set(terms))
                if sum(len(counts) for counts, _ in held.values()) >= HELD_COUNTS:
                    yield from handed_on()
        yield from handed_on()

    found = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "lang string, source string, term binary, n long, n_docs long")
    return (found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
            .withColumn("term", F.col("term").cast("string")))


def _share(count: Column | str, total: str, n_terms: str) -> Column:
    """1 + floor(SHARE_UNIT * (count + 1) / (total + n_terms)), exactly."""
    of = F.nullif(F.col(total).cast("decimal(20,0)") + F.col(n_terms), F.lit(0))
    part = F.lit(SHARE_UNIT).cast("decimal(10,0)") * ((F.col(count) if isinstance(count, str) else count)
                                                      .cast("decimal(19,0)") + 1)
    return 1 + F.call_function("div", part, of)


def _divergence(p: str, q: str) -> Column:
    difference = F.col(p) - F.col(q)
    return F.call_function("div", difference * difference, F.col(q))


def _joint_cells(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and number of shared terms wherever two bitmaps share any."""
    found = []
    step = max(1, _AT_ONCE // max(1, one.size))
    for start in range(0, len(others), step):
        shared = np.bitwise_count(one[:, None] & others[None, start:start + step]).sum(axis=2, dtype=np.int64)
        row, column = np.nonzero(shared)
        found.append((row, column + start, shared[row, column]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _block_divergence(rows: pa.Table) -> pa.Table:
    """What the terms of one block that two sources share add to each ordered pair's
    sum, beyond what each source's terms would add if the other lacked them."""
    names, source = np.unique(rows["source"].to_numpy(), return_inverse=True)
    terms, term = np.unique(rows["term_hash"].to_numpy(), return_inverse=True)
    n, p, none = (rows[c].to_numpy() for c in ("n", "p", "p_none"))
    # One bitmap for each source and count, in the order of the sources.
    _, first, level = np.unique(np.stack([source, n]), axis=1, return_index=True, return_inverse=True)
    bits = np.zeros((len(first), -(-len(terms) // 64)), np.uint64)
    np.bitwise_or.at(bits, (level.ravel(), term // 64), np.uint64(1) << (term % 64).astype(np.uint64))
    owner, p, none = source[first], p[first], none[first]
    sums = []
    for this in range(len(names)):
        own = np.flatnonzero(owner == this)
        row, column, shared = _joint_cells(bits[own], bits)
        row = own[row]

        def figure(share: np.ndarray, other: np.ndarray) -> np.ndarray:
            return (share - other) ** 2 // other

        more = shared * (figure(p[row], p[column]) - figure(p[row], none[column])
                         - figure(none[row], p[column]) + figure(none[row], none[column]))
        total = np.zeros(len(names), np.int64)
        np.add.at(total, owner[column], more)
        seen = np.unique(owner[column])
        sums += [(names[this], names[other], int(total[other])) for other in seen if other != this]
    lang = rows["lang"][0].as_py()
    one, other, value = zip(*sums) if sums else ((), (), ())
    return pa.table({"lang": pa.array([lang] * len(sums), pa.string()), "source": pa.array(one, pa.string()),
                     "item": pa.array(other, pa.string()), "value": pa.array(value, pa.int64())})


def _shared_terms(kept: DataFrame) -> DataFrame:
    """Sums over the terms that two sources share, block by block."""
    # Terms of like frequency stand together, so that a block has few different counts.
    sized = kept.withColumn("size", F.length(F.bin("total")))
    sizes = (sized.select("lang", "size", "term").distinct().groupBy("lang", "size")
             .agg(F.count(F.lit(1)).alias("of_size"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SIZE_PARTS - 1)))))
    most = F.greatest(F.lit(FEWEST_TERMS), F.least(F.lit(MOST_TERMS), 24 - 2 * F.col("size")))
    room = F.call_function("shiftleft", F.lit(1), most)
    blocks = F.ceil(F.col("of_size") / room).cast("long")
    # Most terms of a language are rare ones of a few sizes: they meet their count in parts.
    return (sized.withColumn("term_hash", F.xxhash64("term"))
            .withColumn("part", F.pmod("term_hash", F.lit(SIZE_PARTS)).cast("int"))
            .join(sizes, ["lang", "size", "part"])
            .withColumn("block", F.pmod("term_hash", blocks))
            .select("lang", "size", "block", "source", "term_hash", "n", "p", "p_none")
            .repartition("lang", "size", "block")  # else blocks of like frequency stay together after the join
            .groupBy("lang", "size", "block")
            .applyInArrow(_block_divergence, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _pair_sums(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """lang, source, item (each other source) and the figure summed over all terms."""
    levels = kept.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("terms"), F.min("p").alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("p_none").alias("q_none"),
                          F.col("n_own").alias("n_item"))
    apart = F.col("source") != F.col("item")
    # Each source's terms as if the other had none of them; both ways round.
    rows = levels.join(other, "lang").where(apart)
    own = rows.select("lang", "source", "item", (F.col("terms") * _divergence("p", "q_none")).alias("value"))
    none = groups.select("lang", "source", F.col("p_none"))
    reverse = (rows.select("lang", F.col("source").alias("item"), F.col("item").alias("source"), "terms",
                           F.col("p").alias("q"))
               .join(none, ["lang", "source"])
               .select("lang", "source", "item", (F.col("terms") * _divergence("p_none", "q")).alias("value")))
    rest = (groups.join(other, "lang").where(apart)
            .select("lang", "source", "item",
                    F.coalesce((F.col("n_terms") - F.col("n_own") - F.col("n_item"))
                               * _divergence("p_none", "q_none"), F.lit(0)).alias("value")))
    return (own.union(reverse).union(rest).union(_shared_terms(kept))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, lang_column: str = "lang", source_column: str = "source",
                      text_column: str = "text", min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare each source of a language with its other sources, and with the language.

    Null languages, sources and texts count as empty ones. Each language keeps the
    terms that occur in at least ``min_docs`` of its documents (repeated rows are
    documents of their own). Rows of part ``pair`` hold the figure summed over all
    these terms for each other source; rows of part ``term`` the ``top_terms`` terms
    that the source uses most beyond their share in the language. Equal values are
    ranked by item. A language without kept terms has pairs of value 0; an empty
    table gives no rows.
    """
    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    docs = docs.select(text(lang_column).alias("lang"), text(source_column).alias("source"),
                       text(text_column).alias("text"))
    of_term = Window.partitionBy("lang", "term")
    counts = stored(term_counts(docs).withColumn("in_docs", F.sum("n_docs").over(of_term))
                    .withColumn("total", F.sum("n").over(of_term)).where(F.col("in_docs") >= min_docs)
                    .select("lang", "source", "term", "n", "total"), "term-counts")
    langs = (counts.groupBy("lang", "term").agg(F.max("total").alias("total"))
             .groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("total").alias("lang_total")))
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("n_total"), F.count(F.lit(1)).alias("n_own"))
    groups = stored(docs.select("lang", "source").distinct()
                    .join(own, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
                    .withColumn("p_none", _share(F.lit(0), "n_total", "n_terms")), "source-totals")
    kept = (counts.join(groups, ["lang", "source"])
            .withColumn("p", _share("n", "n_total", "n_terms"))
            .withColumn("q", _share("total", "lang_total", "n_terms")))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                           F.row_number().over(order).alias("rank"))

    over = kept.where(F.col("p") > F.col("q")).select("lang", "source", F.col("term").alias("item"),
                                                      _divergence("p", "q").alias("value"))
    return ranked(_pair_sums(groups, kept), "pair").union(
        ranked(over, "term").where(F.col("rank") <= top_terms))
