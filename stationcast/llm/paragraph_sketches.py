"""Fingerprints of texts from which the differing paragraphs can be read back.

A fingerprint is an invertible Bloom lookup sketch: every paragraph's digest is
XORed into one cell of each of four tables. XORing the cells of two versions
cancels what they share, and peeling recovers the rest: a cell that holds a
single digest (which its check bits tell) is taken out of all tables, which lays
bare further digests. Where that gets stuck, the paragraphs are dealt out over
more sketches, and a part that still gets stuck is tried with larger tables.

All of it is Spark SQL expressions on the row that holds the two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.batches import free_name, stored, text_rows

# A line counts as one paragraph, or as several where sentences end after this many characters.
PARAGRAPH_CHARS = 200
TABLES = 4
# Cells of one table and the first digest bit that chooses among them, for each attempt.
ATTEMPTS = ((8, 32), (16, 44), (32, 40))
PEEL_ROUNDS = 10
# A sketch of the smallest tables recovers about this many digests.
EASY = 8
CHECK_BITS = 24
# Neighbouring ids are put in order together, 2^BLOCK_BITS at most.
BLOCK_BITS = 8


def paragraph_digests(text: Column) -> Column:
    """Digests of the different paragraphs of a text: 40 bits of hash and 24 check bits."""
    found = F.regexp_extract_all(text, F.lit(rf"[^\n]{{{PARAGRAPH_CHARS},}}?[.!?](?= )|[^\n]+"), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: _checked(F.xxhash64(p))))


def _checked(value: Column) -> Column:
    """The value with its last bits replaced by a hash of the others."""
    kept = value.bitwiseAND(F.lit(-1 << CHECK_BITS))
    return kept.bitwiseOR(F.hash(kept).cast("long").bitwiseAND(F.lit((1 << CHECK_BITS) - 1)))


def _slot(digest: Column, table: int, size: int, first_bit: int) -> Column:
    shift = first_bit + table * (size.bit_length() - 1)
    return F.shiftrightunsigned(digest, shift % 64).bitwiseAND(F.lit(size - 1).cast("long"))


def _xor(start: Column, digests: Column) -> Column:
    return F.aggregate(digests, start, lambda so_far, d: so_far.bitwiseXOR(d))


def sketch(digests: Column, size: int = ATTEMPTS[0][0], first_bit: int = ATTEMPTS[0][1]) -> Column:
    """Four tables of ``size`` cells, one after the other, as an array of longs."""
    cells = F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long"))

    def table(number: int) -> Column:
        return F.transform(cells, lambda cell: _xor(F.lit(0).cast("long"), F.filter(
            digests, lambda d: _slot(d, number, size, first_bit) == cell)))
    return F.concat(*[table(number) for number in range(TABLES)])


def _peel(cells: Column, size: int, first_bit: int) -> Column:
    """The digests in the cells of a difference; null if some can't be recovered."""
    def without(left: Column, taken: Column) -> Column:
        def table(number: int) -> Column:
            return F.transform(F.slice(left, number * size + 1, size), lambda cell, at: _xor(cell, F.filter(
                taken, lambda d: _slot(d, number, size, first_bit) == at)))
        return F.concat(*[table(number) for number in range(TABLES)])

    def one_round(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(state["cells"], lambda c: (c != 0) & (_checked(c) == c)))
        after = F.transform(F.array(single), lambda taken: F.struct(
            F.when(F.size(taken) == 0, state["cells"]).otherwise(without(state["cells"], taken)).alias("cells"),
            F.concat(state["found"], taken).alias("found"), (F.size(taken) == 0).alias("ended")))[0]
        return F.when(state["ended"], state).otherwise(after)

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(False).alias("ended"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, one_round, lambda end: F.when(
        ~F.exists(end["cells"], lambda c: c != 0), end["found"]))


def _difference(one: Column, other: Column, attempt: int) -> Column:
    """Subtract the sketches of two lists of digests and peel what is left."""
    size, first_bit = ATTEMPTS[attempt]
    cells = F.zip_with(sketch(one, size, first_bit), sketch(other, size, first_bit), lambda a, b: a.bitwiseXOR(b))
    return _peel(cells, size, first_bit)


def differing_digests(one: Column, other: Column) -> Column:
    """Digests that only one of two lists holds, recovered from their sketches.

    The first try compares the fingerprints themselves. On failure the digests
    are dealt out by their hash over as many sketches as they need, and each of
    these is retried with larger tables if it gets stuck. Should the largest
    fail too, that part's digests are compared directly.
    """
    most = F.greatest(F.size(one) + F.size(other), F.lit(1))
    # Dealt in two steps, so that the work for long texts stays near their length.
    steps = F.ceil(F.sqrt(most / EASY)).cast("long")

    def deal(pair: Column, bit: int) -> Column:
        def part(number: Column) -> Column:
            def own(d: Column) -> Column:
                return F.pmod(F.shiftrightunsigned(d, bit), steps) == number
            return F.struct(F.filter(pair["one"], own).alias("one"), F.filter(pair["other"], own).alias("other"))
        return F.transform(F.sequence(F.lit(0).cast("long"), steps - 1), part)

    def settle(pair: Column) -> Column:
        a, b = pair["one"], pair["other"]
        return F.coalesce(*[_difference(a, b, attempt) for attempt in range(len(ATTEMPTS))],
                          F.array_union(F.array_except(a, b), F.array_except(b, a)))

    whole = F.array(F.struct(one.alias("one"), other.alias("other")))
    parts = F.flatten(F.transform(F.flatten(F.transform(whole, lambda p: deal(p, 24))), lambda p: deal(p, 34)))
    return F.coalesce(_difference(one, other, 0), F.flatten(F.transform(parts, settle)))


def likeness(one: Column, other: Column) -> Column:
    """Share of paragraphs in common, 0 to 1: those shared, counted on both
    sides, over all of both. Two texts without paragraphs are alike."""
    total = F.size(one) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(1 - F.size(differing_digests(one, other)) / total)


def fingerprint(digests: Column) -> Column:
    """The sketch of a text as base64 text."""
    cells = F.transform(sketch(digests), lambda c: F.lpad(F.hex(c), 16, "0"))
    return F.base64(F.unhex(F.array_join(cells, "")))


def _block_order(docs: DataFrame, id_column: str) -> DataFrame:
    """The first id of every block of ids, with the block before it; before the
    first block comes the last. Only ids are moved: blocks are put in order by a
    range partitioning, and one row a partition links these."""
    firsts = (docs.where(F.col(id_column).isNotNull()).groupBy(F.shiftright(id_column, BLOCK_BITS).alias("block"))
              .agg(F.min(id_column).alias("first_id")))
    ordered = stored(firsts.repartitionByRange("block").withColumn("part", F.spark_partition_id()), "id-blocks")
    parts = ordered.groupBy("part").agg(F.max("block").alias("last_block"))
    order = Window.orderBy("part")
    links = parts.select("part", F.coalesce(
        F.lag("last_block").over(order),
        F.max("last_block").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("link"))
    before = F.lag("block").over(Window.partitionBy("part").orderBy("block"))
    return (ordered.withColumn("before", before).join(links, "part")
            .select("first_id", F.coalesce("before", "link").alias("before")))


def with_next_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   next_column: str = "next_text") -> DataFrame:
    """Add the text of the document with the next larger id (after the last, the first).

    Texts are shuffled once, in blocks of neighbouring ids; the first document of
    each block visits the block before it. Rows with one id follow each other in
    the order of their texts. A row without an id has no next text (null).
    """
    block, visits, first = (free_name(docs, name) for name in ("block", "visits", "first_id"))
    guests = _block_order(docs, id_column).select(F.col("first_id").alias(first), F.col("before").alias(visits))
    own = F.struct(F.coalesce(F.shiftright(id_column, BLOCK_BITS), F.xxhash64(text_column)).alias("at"),
                   F.col(id_column).isNull().alias("alone"), F.lit(False).alias("guest"))
    guest = F.struct(F.col(visits).alias("at"), F.lit(False).alias("alone"), F.lit(True).alias("guest"))
    places = F.when(F.col(visits).isNull(), F.array(own)).otherwise(F.array(own, guest))
    order = (Window.partitionBy(F.col(block)["at"], F.col(block)["alone"])
             .orderBy(F.col(block)["guest"], id_column, text_column))
    following = F.when(~F.col(block)["alone"], F.lead(text_column).over(order))
    return (docs.join(guests, F.col(id_column) == F.col(first), "left")
            .withColumn(block, F.explode(places)).withColumn(next_column, following)
            .where(~F.col(block)["guest"]).drop(block, visits, first))


def half_replaced(text: Column, following: Column) -> Column:
    """The text with its last half (rounded down) replaced by as many first
    characters of the following one, or all of them if there are fewer."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.left(text, F.length(text) - half), F.left(F.coalesce(following, F.lit("")), half))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edited text ends with the beginning of the next document (see
    ``half_replaced`` and ``with_next_text``). ``near_edited`` and ``near_next``
    are the likeness of the text to its edited version and to the next document,
    read from their sketches. A null text counts as an empty one; a row without an
    id has no next document, which counts as an empty text.
    """
    docs = with_next_text(text_rows(docs, id_column, text_column))
    docs = docs.select("doc_id", "text", F.coalesce("next_text", F.lit("")).alias("next_text"))
    docs = docs.withColumn("edited", half_replaced(F.col("text"), F.col("next_text"))).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[paragraph_digests(F.col(name)).alias(name) for name in ("text", "edited", "next_text")])
    text, edited = F.col("text"), F.col("edited")
    return docs.select("doc_id", "n_chars", "edited_sha256", fingerprint(text).alias("fingerprint"),
                       fingerprint(edited).alias("edited_fingerprint"), likeness(text, edited).alias("near_edited"),
                       likeness(text, F.col("next_text")).alias("near_next"))
