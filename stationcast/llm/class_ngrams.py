"""Score texts with a class-based bigram model.

Words are grouped into classes by the exchange algorithm: each word moves to
the class that makes the likelihood of the corpus' class bigrams highest, until
none wants to move. A text's probability is the product, over its words, of
the probability of the word's class after the one before and of the word
within its class.

The exchange starts with frequent words and, for all others, groups of similar
spelling, on a table whose size doesn't depend on the corpus. Spark then counts
which classes stand before and after each single word, and every word moves to
the class that suits its company best. Unseen words take the class that most tokens of
their spelling have, and share a part of its probability by their letters, so
that the words of a class, seen or not, never add up to more than one. Word counts
and classes stay in Spark: tasks know the words above a minimum share of the
corpus, and rarer ones are looked up by a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import map_pieces, pieces, stored, stored_for_now, text_rows

#: A word with at least this share of all tokens starts in a class of its own choice.
CLUSTERED_SHARE = 1 / 4096
#: A word with at least this share is known to every task: a million words at most.
KNOWN_SHARE = 1e-6
SPELLINGS = 512
CLASSES = 64
#: How often known words move to their best class; rarer ones do so once.
MOVES = 2
#: Tokens that the unseen words of a spelling count for, for each seen one.
UNSEEN = 0.75
#: Stands for the end of a text; no word holds white space.
END = b"\n"
END_OF_WORD = b" "
_PIECE_BYTES = 4 << 20
_HELD_COUNTS = 4_000_000
_GIVEN_COUNTS = 1 << 18
#: A count takes these bits of a number; the rest says what was counted.
_TIMES_BITS = 20
_MOST_TIMES = (1 << _TIMES_BITS) - 1


def words_of(text: str) -> list[bytes]:
    """Runs of bytes other than ASCII white space, with A to Z in lower case."""
    return text.encode().lower().split()


def spelling(word: bytes) -> int:
    """The group of words that look like this one."""
    return zlib.crc32(word[:2] + word[-1:]) % SPELLINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n``, its tokens in ``texts``; each text has one END."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for piece in pieces(batch, _PIECE_BYTES):
                for text in piece["text"].to_pylist():
                    found.update(words_of(text))
                found[END] += piece.num_rows
                if len(found) > 1_000_000:
                    yield _pairs(found)
                    found.clear()
        yield _pairs(found)

    def _pairs(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()),
                                           pa.array(found.values(), pa.int64())], ["word", "n"])

    return (texts.select("text").mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class _Ids(dict):
    """Numbers of the known words; any other word has that of its spelling."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + spelling(word)


def number_words(texts: DataFrame, known: list[bytes]) -> DataFrame:
    """Runs of texts as word numbers, so that later passes needn't read text.

    ``ids`` packs a number for each word, starting with an END; those from
    ``len(known)`` on are spellings. ``rare`` holds the words they stand for.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _Ids(zip(known, range(len(known))))
        for batch in batches:
            for piece in pieces(batch, _PIECE_BYTES):
                words = [END]
                for text in piece["text"].to_pylist():
                    words += words_of(text)
                    words.append(END)
                row = np.fromiter(map(ids.__getitem__, words), "<u4", len(words))
                rare = b" ".join([words[k] for k in np.flatnonzero(row >= len(known)).tolist()])
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes()], pa.binary()),
                                                  pa.array([rare], pa.binary())], ["ids", "rare"])

    return texts.select("text").mapInArrow(number, "ids binary, rare binary")


def count_pairs(numbered: DataFrame, group_of: np.ndarray, size: int) -> np.ndarray:
    """How often each group of words follows each other one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                row = group_of[np.frombuffer(ids.as_buffer(), "<u4")]
                pairs, times = np.unique(row[:-1] * size + row[1:], return_counts=True)
                total[pairs] += times
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    found = (numbered.select("ids").mapInArrow(count, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros(size * size, np.float64)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, passes: int = 8) -> np.ndarray:
    """Class of each unit, by exchanges that raise the class bigrams' likelihood."""
    def f(x):
        return x * np.log(np.maximum(x, 1))

    size = len(pairs)
    classes = min(classes, size)
    weight = pairs.sum(0) + pairs.sum(1)
    by_weight = np.argsort(-weight, kind="stable")
    member = np.empty(size, np.int64)
    member[by_weight] = np.arange(size) % classes
    one_hot = np.eye(classes)[member]
    table = one_hot.T @ pairs @ one_hot
    after, before = pairs @ one_hot, pairs.T @ one_hot  # of each unit, by class
    ahead, behind = pairs.sum(1), pairs.sum(0)
    diagonal = np.arange(classes)
    for _ in range(passes):
        moved = 0
        for unit in by_weight[:int((weight > 0).sum())]:
            old, itself = member[unit], pairs[unit, unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[old] -= itself
            left[old] -= itself
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= itself
            # Tokens of each class without the unit, whose neighbours stay.
            rows, columns = table.sum(1) + left, table.sum(0) + right
            both = f(table)
            gain = (f(table + right) - both).sum(1) + (f(table + left[:, None]) - both).sum(0)
            corner = table[diagonal, diagonal]
            gain += (f(corner + right + left + itself) - f(corner + right) - f(corner + left) + f(corner))
            gain -= f(rows + ahead[unit]) - f(rows) + f(columns + behind[unit]) - f(columns)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += itself
            if new != old:
                member[unit] = new
                moved += 1
                for side, counts in ((after, pairs[:, unit]), (before, pairs[unit])):
                    side[:, old] -= counts
                    side[:, new] += counts
        if not moved:
            break
    return member


class _Numbers(dict):
    """Numbers words as they are met, from ``first`` on."""

    def __init__(self, first: int):
        super().__init__()
        self.first = first

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.first + len(self)
        return number


def company_counts(codes: np.ndarray) -> np.ndarray:
    """The different ``codes`` and how often each occurs, in one number."""
    parts = []
    for start in range(0, len(codes), _MOST_TIMES):
        found, times = np.unique(codes[start:start + _MOST_TIMES], return_counts=True)
        parts.append(found << _TIMES_BITS | times)
    return np.concatenate(parts) if parts else codes


def company_rows(held: list[np.ndarray], names: list[bytes], width: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``count_company`` from ``company_counts``, which are taken out of ``held``.

    The rows come in small batches, as Spark keeps each whole outside its heap. A word
    at the end of one can go on in the next.
    """
    counts = np.concatenate(held)
    held.clear()
    counts.sort()
    for start in range(0, len(counts), _GIVEN_COUNTS):
        codes, times = np.divmod(counts[start:start + _GIVEN_COUNTS], 1 << _TIMES_BITS)
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        times = np.add.reduceat(times, first)
        word, code = np.divmod(codes[first], width)
        ends = np.append(np.flatnonzero(np.diff(word)) + 1, len(word))
        offsets = np.concatenate([[0], ends * 8]).astype(np.int32)
        company = pa.Array.from_buffers(pa.binary(), len(ends), [
            None, pa.py_buffer(offsets.tobytes()), pa.py_buffer((times * width + code).astype("<i8").tobytes())])
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[k] for k in word[ends - 1].tolist()], pa.binary()), company], ["word", "company"])


def count_company(numbered: DataFrame, known: list[bytes], class_of: np.ndarray, classes: int,
                  rare_too: bool) -> DataFrame:
    """How often each class stands before and after each word.

    ``company`` packs numbers n * 2 * classes + c, with c from ``classes`` on for
    the class after the word; a word has one or more rows from each task that met it.
    """
    width = 2 * classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Numbers(len(known)), [], 0
        for batch in batches:
            for ids, rare in zip(batch["ids"], batch["rare"]):
                row = np.frombuffer(ids.as_buffer(), "<u4").astype(np.int64)
                near, unknown = class_of[row], row >= len(known)
                if rare_too and unknown.any():
                    row[unknown] = list(map(numbers.__getitem__, rare.as_py().split(b" ")))
                for codes in (row[1:] * width + near[:-1], row[:-1] * width + classes + near[1:]):
                    held.append(company_counts(codes if rare_too else codes[codes < len(known) * width]))
                    size += len(held[-1])
                if size > _HELD_COUNTS:
                    yield from company_rows(held, [*known, *numbers], width)
                    numbers, size = _Numbers(len(known)), 0
        if size:
            yield from company_rows(held, [*known, *numbers], width)

    return numbered.mapInArrow(count, "word binary, company binary")


def follow_logs(table: np.ndarray) -> np.ndarray:
    """Log10 probability of each class after each one."""
    share = (table.sum(0) + 1) / (table.sum() + len(table))
    return np.log10((table + 5 * share) / (table.sum(1, keepdims=True) + 5))


class Letters:
    """Chances of unseen words: of their letters, each after the one before."""

    def __init__(self, pairs: np.ndarray):
        """``pairs`` counts bytes after bytes, with a space around each word."""
        self.follows = follow_logs(pairs)
        space = END_OF_WORD[0]
        chance = 10 ** self.follows
        first, last = chance[space].copy(), chance[:, space].copy()
        first[space] = last[space] = chance[space] = chance[:, space] = 0
        # Chance of each last letter after a second one, over all lengths between them:
        # the powers of the table added up, twice as many each time.
        onward, power = np.eye(256), chance
        while power.max() > 1e-18:
            onward, power = onward + onward @ power, power @ power
        onward = onward * last
        # The checksum of three bytes is the combination of those with one byte each.
        second, third = (np.array([zlib.crc32(b) for b in made]) for made in (
            [bytes([0, k, 0]) for k in range(256)], [bytes([0, 0, k]) for k in range(256)]))
        both = second[:, None] ^ third
        share = np.zeros(SPELLINGS)
        for k in range(256):
            share[spelling(bytes([k]))] += first[k] * last[k]
            share += np.bincount(((both ^ zlib.crc32(bytes([k, 0, 0]))) % SPELLINGS).ravel(),
                                 (first[k] * chance[k][:, None] * onward).ravel(), SPELLINGS)
        #: Log10 of the chance that a word has each spelling.
        self.spellings = np.log10(share)

    def logs(self, words: list[bytes], looks: np.ndarray) -> np.ndarray:
        """Log10 chance of each word among all words of its spelling, given in ``looks``."""
        if not words:
            return np.zeros(0)
        row = np.frombuffer(END_OF_WORD + END_OF_WORD.join(words) + END_OF_WORD, np.uint8)
        steps = self.follows[row[:-1], row[1:]]
        return np.add.reduceat(steps, np.flatnonzero(row == END_OF_WORD[0])[:-1]) - self.spellings[looks]


def count_letters(words: DataFrame) -> np.ndarray:
    """How often each byte follows each other one in the different words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for piece in pieces(batch, _PIECE_BYTES):
                row = np.frombuffer(END_OF_WORD + END_OF_WORD.join(piece["word"].to_pylist()) + END_OF_WORD,
                                    np.uint8).astype(np.int64)
                total += np.bincount(row[:-1] * 256 + row[1:], minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    pairs = np.zeros(1 << 16)
    for row in (words.select("word").mapInArrow(count, "pair long, n long")
                .groupBy("pair").agg(F.sum("n").alias("n")).collect()):
        pairs[row.pair] = row.n
    return pairs.reshape(256, 256)


def best_classes(company: DataFrame, table: np.ndarray, letters: Letters) -> DataFrame:
    """``word``, ``n``, the ``class`` in which its tokens are most likely, and
    ``letters``, its chance by letters.

    Rows without a word hold ``pairs``: the classes on either side of the words,
    with the words in their new classes, packed as n * classes^2 + pair.
    """
    classes, follows = len(table), follow_logs(table)
    # A token's class after the one before, the token in its class, and the class that comes next.
    worth = np.concatenate([follows - np.log10(table.sum(0) + 1), follows.T])

    def choose(names: list[bytes], packed: list[bytes], pairs: np.ndarray) -> pa.RecordBatch:
        new = np.array([a != b for a, b in zip(names, [None, *names])])
        group = np.repeat(np.cumsum(new) - 1, [len(p) // 8 for p in packed])
        n, code = np.divmod(np.frombuffer(b"".join(packed), "<i8"), 2 * classes)
        counts = np.bincount(group * 2 * classes + code, n, new.sum() * 2 * classes).reshape(-1, 2 * classes)
        chosen = (counts @ worth).argmax(1)
        moved = np.eye(classes)[chosen].T @ counts
        pairs += moved[:, :classes].T + moved[:, classes:]
        words = [names[k] for k in np.flatnonzero(new)]
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array(counts[:, :classes].sum(1).astype(np.int64)),
             pa.array(chosen.astype(np.int32)), pa.array(letters.logs(words, [spelling(w) for w in words])),
             pa.nulls(len(words), pa.binary())], ["word", "n", "class", "letters", "pairs"])

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, packed, pairs = [], [], np.zeros((classes, classes))
        for batch in batches:
            names += batch["word"].to_pylist()
            packed += batch["company"].to_pylist()
            # The last word may go on in the next batch.
            last = names.index(names[-1]) if names else 0
            if last:
                yield choose(names[:last], packed[:last], pairs)
                names, packed = names[last:], packed[last:]
        if names:
            yield choose(names, packed, pairs)
        found = np.flatnonzero(pairs)
        coded = pairs.ravel()[found].astype("<i8") * classes * classes + found
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.float64()),
             pa.array([coded.tobytes()], pa.binary())], ["word", "n", "class", "letters", "pairs"])

    return (company.repartition("word").sortWithinPartitions("word")
            .mapInArrow(move, "word binary, n long, class int, letters double, pairs binary"))


def class_pairs(packed: list[bytes], classes: int) -> np.ndarray:
    """Sum of the packed pairs of classes, as a table."""
    n, pair = np.divmod(np.frombuffer(b"".join(packed), "<i8"), classes * classes)
    return np.bincount(pair, n, classes * classes).reshape(classes, classes)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model; all probabilities are log10."""

    words: DataFrame          # word, n, class, letters: every training word
    known: list[bytes]        # words that every task knows
    known_counts: np.ndarray
    known_classes: np.ndarray
    spelled: np.ndarray       # class of unseen words of each spelling
    unseen: np.ndarray        # tokens they count for, all together
    letters: Letters          # how that is shared among them
    mass: np.ndarray          # tokens of each class, unseen ones too
    follows: np.ndarray       # class after class
    tokens: int
    distinct: int
    least_known: float        # tokens of the rarest known word


def fit_class_model(texts: DataFrame, classes: int = CLASSES,
                    clustered_share: float = CLUSTERED_SHARE,
                    known_share: float = KNOWN_SHARE, moves: int = MOVES) -> ClassModel:
    """Learn from ``texts`` (text, not null). No texts make a model in which
    every word is unseen."""
    words = stored(count_words(texts), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least_known = max(1.0, known_share * tokens)
    frequent = sorted(((r.n, bytes(r.word)) for r in
                       words.where(F.col("n") >= least_known).collect()), reverse=True)
    own = sum(n >= clustered_share * tokens for n, _ in frequent)
    known, counts = [w for _, w in frequent], np.array([n for n, _ in frequent], np.float64)
    letters = Letters(count_letters(words))
    units = np.concatenate([np.arange(own), [own + spelling(w) for w in known[own:]],
                            np.arange(own, own + SPELLINGS)]).astype(np.int64)
    with stored_for_now(number_words(texts, known), "numbered") as numbered:
        member = exchange_classes(count_pairs(numbered, units, own + SPELLINGS), classes)
        classes, spelled, class_of = int(member.max()) + 1, member[own:], member[units]
        # Known words move first; the last time, all others do too.
        for left in reversed(range(max(1, moves))):
            table = count_pairs(numbered, class_of, classes)
            words = stored(best_classes(count_company(numbered, known, class_of, classes, rare_too=not left),
                                        table, letters), "word-classes")
            moved = {bytes(r.word): r["class"] for r in words.where(F.col("n") >= least_known).collect()}
            class_of = np.array([*(moved[w] for w in known), *spelled], np.int64)
    table = class_pairs([r.pairs for r in words.where("word is null").collect()], classes)
    words = words.where("word is not null").drop("pairs")
    per_spelling = np.zeros((2, SPELLINGS, classes))
    for row in words.groupBy(spelling_column("word").alias("s"), "class").agg(
            F.sum(F.when(F.col("n") < clustered_share * tokens, F.col("n")).otherwise(0)).alias("n"),
            F.count("*").alias("distinct")).collect():
        per_spelling[:, row.s, row["class"]] = row.n, row.distinct
    spelled = np.where(per_spelling[0].any(1), per_spelling[0].argmax(1), spelled)
    unseen = 1 + UNSEEN * per_spelling[1].sum(1)
    mass = np.bincount(spelled, unseen, classes)
    for row in words.groupBy("class").agg(F.sum("n").alias("n")).collect():
        mass[row["class"]] += row.n
    return ClassModel(words, known, counts, class_of[:len(known)], spelled, unseen, letters, mass,
                      follow_logs(table / 2), tokens, distinct, least_known)


def spelling_column(word: str):
    """``spelling`` as a column."""
    c = F.col(word)
    return F.pmod(F.crc32(F.concat(F.substring(c, 1, 2), F.substring(c, -1, 1))),
                  F.lit(SPELLINGS)).cast("int")


def _final_classes(rows: dict) -> Iterator[np.ndarray]:
    """Classes of each text's words, those found by the join put in their places."""
    for packed, found in zip(rows["classes"], rows["found"]):
        row = np.frombuffer(packed, "<u2").astype(np.int64)
        if found:
            place, of = np.divmod(np.array(found, np.int64), 1 << 16)
            row[place] = of
        yield row


def _classified(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Rows of ``docs`` with their counts, the log probability of their words
    alone and within their classes, and the classes for ``_final_classes``."""
    known, known_classes, spelled, letters = model.known, model.known_classes, model.spelled, model.letters
    total = float(np.log10(model.tokens + model.distinct + 1))
    unseen_logs = np.log10(model.unseen) - np.log10(model.mass)[spelled]
    # Known words by their numbers, then spellings. Until the join below says otherwise,
    # rare words count as unseen.
    base = np.concatenate([np.log10(model.known_counts + 1), np.zeros(SPELLINGS)])
    within = np.concatenate([np.log10(model.known_counts) - np.log10(model.mass)[known_classes], unseen_logs])
    class_of = np.concatenate([known_classes, spelled]).astype("<u2")

    def make():
        ids = _Ids(zip(known, range(len(known))))
        end = class_of[ids[END]].tobytes()

        def classify(rows: dict) -> dict:
            words, ends = [], [0]
            for text in rows["text"]:
                words += words_of(text)
                words.append(END)
                ends.append(len(words))
            at = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
            starts, lengths = np.array(ends[:-1]), np.diff(ends)
            places = np.flatnonzero(at >= len(known))
            rare = [words[k] for k in places.tolist()]
            score = within[at]
            score[places] += letters.logs(rare, at[places] - len(known))
            cuts = np.searchsorted(places, ends)
            in_text = places - np.repeat(starts, np.diff(cuts)) + 1
            classes = class_of[at]
            return {"doc_id": rows["doc_id"], "n_tokens": lengths, "n_known": lengths - np.diff(cuts),
                    "base_score": np.add.reduceat(base[at], starts) - total * lengths,
                    "score": np.add.reduceat(score, starts),
                    "classes": [end + classes[a:b].tobytes() for a, b in zip(ends, ends[1:])],
                    "rare": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(rare, pa.binary())),
                    "places": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(in_text, pa.int32()))}
        return classify

    made = map_pieces(docs, "doc_id long, n_tokens long, n_known long, base_score double, score double, "
                      "classes binary, rare array<binary>, places array<int>", make)
    made = stored(made.withColumn("row", F.monotonically_increasing_id()), "classified")
    spark = docs.sparkSession
    looks = spark.createDataFrame([(s, float(v)) for s, v in enumerate(unseen_logs)], "spelling int, unseen double")
    masses = spark.createDataFrame([(c, float(v)) for c, v in enumerate(np.log10(model.mass))],
                                   "class int, mass double")
    rare_words = (model.words.where(F.col("n") < model.least_known)
                  .withColumn("spelling", spelling_column("word"))
                  .join(F.broadcast(looks), "spelling").join(F.broadcast(masses), "class")
                  .select("word", "class", F.log10(F.col("n") + 1).alias("more_base"),
                          (F.log10("n") - F.col("mass") - F.col("unseen") - F.col("letters")).alias("more_score")))
    found = (made.select("row", F.explode(F.arrays_zip("rare", "places")).alias("token"))
             .select("row", F.col("token.rare").alias("word"), F.col("token.places").alias("place"))
             .join(rare_words, "word")
             .groupBy("row").agg(F.count("*").alias("more_known"), F.sum("more_base").alias("more_base"),
                                 F.sum("more_score").alias("more_score"),
                                 F.collect_list(F.col("place").cast("long") * (1 << 16) + F.col("class"))
                                 .alias("found")))
    with_more = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return made.drop("rare", "places").join(found, "row", "left").select(
        "doc_id", "n_tokens", with_more("n_known", F.col("more_known")),
        with_more("base_score", F.col("more_base")), with_more("score", F.col("more_score")), "classes", "found")


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text), as log10 probabilities.

    Returns doc_id, n_tokens (words and the end), n_known (tokens seen in
    training), base_score (single tokens, each count plus one) and score (the
    model's). A null text counts as empty and has its end alone.
    """
    follows = model.follows

    def make():
        def score(rows: dict) -> dict:
            more = [follows[row[:-1], row[1:]].sum() for row in _final_classes(rows)]
            return {**rows, "score": np.array(rows["score"]) + more}
        return score

    return map_pieces(_classified(text_rows(docs), model),
                      "doc_id long, n_tokens long, n_known long, base_score double, score double", make)
