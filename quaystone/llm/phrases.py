"""Phrases whose words keep company more often than chance, mined with counting quotient filters.

1. Words are counted per language.  A word's id is a 64-bit hash of language and word; the ids are checked
   to be one-to-one and chosen anew if they are not, so no dictionary has to reach every task.
2. Phrases are counted length by length.  A phrase can only be frequent if its first and last words without
   one are, which a bit table of fixed size tells before anything is counted.
3. Each task counts its phrases in quotient filters.  The ids of a phrase are permuted, invertibly, so that the
   first number is evenly spread.  Its high bits are the quotient and name a slot; the rest is kept in full as
   the remainder.  So a filter loses nothing and still takes about half the room.
4. Filters are sorted, one for each part of the number range, so those of all tasks merge part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as counting

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.groups import map_groups
from quaystone.llm.words import LOWER_ASCII, mix, text_block, text_pieces, word_bounds, word_dictionary, word_hashes
from quaystone.sources.tables import read_table

LONGEST = 5
TABLE_BITS = 27
PENDING_NUMBERS = 6_000_000
PIECE_BYTES = 4 << 20

_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_IN_WORD = ~_BREAK
_IN_WORD[[0x20, 0x09]] = False
_TURN = np.random.default_rng(77).integers(0, 2**64, LONGEST + 1, dtype=np.uint64) | np.uint64(1)

Counts = tuple[np.ndarray, np.ndarray]


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words in order, each word's text, and a number that grows where no phrase may go on."""
    block, offsets = text_block(texts)
    block = LOWER_ASCII[block]
    starts, ends, first = word_bounds(block, offsets, _IN_WORD)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return word_dictionary(block, starts, ends, _IN_WORD), owner, np.searchsorted(np.flatnonzero(_BREAK[block]), starts) + owner


def _hashes(texts: pa.Array, seed: int) -> np.ndarray:
    block, offsets = text_block(texts)
    return word_hashes(np.random.default_rng(seed).permutation(256).astype(np.uint8)[block], offsets[:-1], offsets[1:])


def _word_ids(words: pa.Array, languages: np.ndarray, seed: int) -> np.ndarray:
    return mix(_hashes(words, seed) + languages * _TURN[-1])


def _vocabulary(documents: DataFrame, seed: int) -> DataFrame:
    """``lang``, ``word``, ``id`` and ``n``, one row for each word of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, "text", PIECE_BYTES):
            words, owner, _ = _words(piece.column("text"))
            languages = piece.column("lang").dictionary_encode()
            size = max(1, len(words.dictionary))
            pairs, n = np.unique(languages.indices.to_numpy()[owner] * np.int64(size) + words.indices.to_numpy(),
                                 return_counts=True)
            lang, word = pa.array(pairs // size), pa.array(pairs % size)
            found = words.dictionary.take(word)
            ids = _word_ids(found, _hashes(languages.dictionary, seed)[pairs // size], seed)
            yield pa.RecordBatch.from_arrays(
                [languages.dictionary.take(lang), found.cast(pa.string()), pa.array(ids.view(np.int64)), pa.array(n)],
                ["lang", "word", "id", "n"])

    return (documents.mapInArrow(count, "lang string, word string, id long, n long")
            .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")))


def permute(phrases: np.ndarray) -> np.ndarray:
    """Spreads the first word ids of phrases (one column each) by the others; doing it twice gives them back."""
    spread = phrases.copy()
    if len(phrases) > 1:
        spread[0] ^= mix((phrases[1:] * _TURN[1:len(phrases), None]).sum(axis=0, dtype=np.uint64))
    return spread


def add_up(keys: np.ndarray, n: np.ndarray) -> Counts:
    """The distinct keys (columns) in ascending order of their first number, and the sum of ``n`` for each."""
    if not len(n):
        return keys, n
    order = np.argsort(keys[0])
    for _ in range(2):
        keys, n = keys[:, order], n[order]
        close = keys[0, 1:] == keys[0, :-1]
        equal = close & (keys[1:, 1:] == keys[1:, :-1]).all(axis=0)
        if (close == equal).all():
            break
        order = np.lexsort(keys[::-1])  # different keys share a first number
    heads = np.flatnonzero(np.append(True, ~equal))
    return keys[:, heads], np.add.reduceat(n, heads)


def pack_filter(keys: np.ndarray, n: np.ndarray, part_bits: int) -> bytes:
    """A counting quotient filter of sorted keys that share the first ``part_bits`` bits.

    For each slot the number of its entries; then all remainders; then the counts, those over 254 apart.
    """
    bits = len(n).bit_length() - 1
    slots = _slots(keys[0], part_bits, bits)
    filled = np.bincount(slots.astype(np.int64), minlength=1 << bits)
    wide = filled.max() > 255
    left = -(-(64 - part_bits - bits) // 8)
    first = np.ascontiguousarray(keys[0]).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :left]
    small = np.minimum(n, 255).astype(np.uint8)
    return b"".join([np.array([len(n), len(keys), wide], "<i8").tobytes(), filled.astype("<i8" if wide else np.uint8).tobytes(),
                     first.tobytes(), keys[1:].astype("<u8").tobytes(), small.tobytes(), n[small == 255].astype("<i8").tobytes()])


def _slots(first: np.ndarray, part_bits: int, bits: int) -> np.ndarray:
    return (first << np.uint64(part_bits)) >> np.uint64(64 - bits) if bits else np.zeros(len(first), np.uint64)


def unpack_filter(packed: bytes, part: int, part_bits: int) -> Counts:
    """The keys and counts that ``pack_filter`` was given."""
    size, lanes, wide = np.frombuffer(packed, "<i8", 3).tolist()
    bits, at = size.bit_length() - 1, 24

    def take(kind, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(packed, kind, count, at)
        at += found.nbytes
        return found

    slots = np.repeat(np.arange(1 << bits, dtype=np.uint64), take("<i8" if wide else np.uint8, 1 << bits))
    free = 64 - part_bits - bits
    first = np.zeros((size, 8), np.uint8)
    first[:, :-(-free // 8)] = take(np.uint8, size * -(-free // 8)).reshape(size, -1)
    keys = np.empty((lanes, size), np.uint64)
    keys[0] = first.view("<u8").ravel() & np.uint64((1 << free) - 1)
    keys[0] |= slots << np.uint64(free)
    if part_bits:
        keys[0] |= np.uint64(part << (64 - part_bits))
    keys[1:] = take("<u8", (lanes - 1) * size).reshape(lanes - 1, size)
    n = take(np.uint8, size).astype(np.int64)
    over = np.flatnonzero(n == 255)
    n[over] = take("<i8", len(over))
    return keys, n


class Pending:
    """Counts of phrases that have not been added up yet; they never take much more than ``PENDING_NUMBERS`` numbers."""

    def __init__(self):
        self.parts: list[Counts] = []
        self.numbers = 0

    def add(self, keys: np.ndarray, n: np.ndarray) -> bool:
        """Takes the counts; says whether so many distinct phrases wait that they should be passed on."""
        self.parts.append((keys, n))
        self.numbers += keys.size
        if self.numbers > PENDING_NUMBERS:
            self.parts = [self.take()]
            self.numbers = self.parts[0][0].size
        return 2 * self.numbers > PENDING_NUMBERS and len(self.parts) == 1

    def take(self) -> Counts | None:
        parts, self.parts, self.numbers = self.parts, [], 0
        return add_up(np.hstack([k for k, _ in parts]), np.concatenate([n for _, n in parts])) if parts else None


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """A table of 2^27 bits, those of the frequent phrases set; its size doesn't depend on the data."""
    place = F.shiftrightunsigned("place", 64 - TABLE_BITS)
    rows = (phrases.groupBy(F.shiftright(place, 6).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(place, {64 - TABLE_BITS}) & 63 as int))")).alias("bits"))
            .toPandas())
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _frequent_phrases(documents: DataFrame, shorter: DataFrame, length: int, seed: int, min_count: int) -> DataFrame:
    """``words`` (their ids), ``place`` and ``n`` of the phrases of ``length`` words with at least ``min_count`` uses."""
    spark = documents.sparkSession
    table = spark.sparkContext.broadcast(_bit_table(shorter))
    part_bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()

    def filters(found: Counts | None) -> Iterator[pa.RecordBatch]:
        if found is None or not len(found[1]):
            return
        keys, n = found
        parts = keys[0] >> np.uint64(64 - part_bits)
        heads = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts[heads].astype(np.int64)),
             pa.array([pack_filter(keys[:, a:b], n[a:b], part_bits) for a, b in zip(heads, [*heads[1:], len(n)])], pa.binary())],
            ["part", "filter"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = Pending()
        for piece in text_pieces(batches, "text", PIECE_BYTES):
            words, owner, run = _words(piece.column("text"))
            if len(run) < length:
                continue
            languages = piece.column("lang").dictionary_encode()
            of_text = _hashes(languages.dictionary, seed)[languages.indices.to_numpy()]
            ids = mix(_hashes(words.dictionary, seed)[words.indices.to_numpy()] + of_text[owner] * _TURN[-1])
            part = np.stack([ids[j:len(ids) - length + 2 + j] for j in range(length - 1)])
            place = permute(part)[0] >> np.uint64(64 - TABLE_BITS)
            maybe = (table.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
            at = np.flatnonzero(maybe[:-1] & maybe[1:] & (run[length - 1:] == run[:len(run) - length + 1]))
            if pending.add(*add_up(permute(np.stack([ids[at + j] for j in range(length)])), np.ones(len(at), np.int64))):
                yield from filters(pending.take())
        yield from filters(pending.take())

    def merge(group: pa.Table) -> pa.RecordBatch | None:
        pending = Pending()
        for part, packed in zip(group["part"].to_pylist(), group["filter"]):
            pending.add(*unpack_filter(packed.as_buffer(), part, part_bits))
        keys, n = pending.take()
        often = n >= min_count
        keys, n = keys[:, often], n[often]
        if not len(n):
            return None
        words = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * length, pa.int32()),
                                         pa.array(permute(keys).T.ravel().view(np.int64)))
        return pa.RecordBatch.from_arrays([words, pa.array(keys[0].view(np.int64)), pa.array(n)], ["words", "place", "n"])

    return map_groups(documents.mapInArrow(count, "part long, filter binary"), ["part"], merge,
                      "words array<long>, place long, n long").checkpoint()


def weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (``words``, ``a``, ``n``) with ``l``, ``r`` and ``score`` of the cut into two parts that scores least.

    ``score`` is ``1000 * a * n / (l * r)``, rounded down: a thousand times how much more often the parts meet than
    they would by chance.  ``counts`` has ``words`` and ``f`` for every part.
    """
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumn("head", F.slice("words", 1, F.col("k"))).withColumn(
        "tail", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select(F.col("words").alias(part), F.col("f").alias(name)), part)
    wide = {c: f"cast({c} as decimal(38,0))" for c in ("a", "n", "l", "r")}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    return (cuts.groupBy("words", "a", "n", "lang").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score"))


def find_collocations(documents: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language, by how much more often they occur than by chance.

    ``documents`` has ``text`` and ``lang`` (NULL: ``und``).  Phrases don't cross punctuation or line ends.  Letters A to
    Z count as small.  Returns ``lang``, ``rank``, ``phrase``, ``a`` (its uses, ``min_count`` at least), ``l`` and ``r``
    (uses of the two parts that it is cut into), ``n`` (words of the language) and ``score`` (see ``weakest_cuts``).  A
    phrase that only ever occurs inside one longer frequent phrase is left out.

    NULL and empty texts have no words.  Repeated rows count each time.  Equal scores are ordered by uses, then phrase.
    An empty table gives an empty result.  Very long texts are whole.  Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    for seed in counting():
        vocabulary = _vocabulary(documents, seed).checkpoint()
        if vocabulary.groupBy("id").count().where("count > 1").isEmpty():
            break
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    names = vocabulary.where(F.col("n") >= min_count)
    levels = [names.select(F.array("id").alias("words"), F.col("id").alias("place"), "n")]
    for length in range(2, LONGEST + 1):
        levels.append(_frequent_phrases(documents, levels[-1], length, seed, min_count))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.union(level)
    counts = counts.select("words", F.col("n").alias("f"))

    phrases = counts.where(F.size("words") > 1)
    longer = counts.where(F.size("words") > 2)
    inside = longer.select(F.slice("words", 1, F.size("words") - 1).alias("words"), "f").union(
        longer.select(F.slice("words", 2, F.size("words") - 1), "f"))
    free = phrases.join(inside, ["words", "f"], "left_anti").withColumnRenamed("f", "a")
    free = free.join(names.select("lang", "id"), F.col("words")[0] == F.col("id")).drop("id").join(totals, "lang")
    scored = weakest_cuts(free, counts)

    # Only what leads its part of a language can lead the language, so no task sees all phrases of one.
    parts = F.pmod(F.xxhash64("words"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    lead = [F.desc("score"), F.desc("a")]
    leading = scored.withColumn("part", parts)
    for group in (["lang", "part"], ["lang"]):
        leading = leading.withColumn("place", F.rank().over(Window.partitionBy(*group).orderBy(*lead))).where(
            F.col("place") <= top)
    leading = leading.drop("part", "place")
    spelled = (leading.select("words", F.posexplode("words").alias("at", "id"))
               .join(names.select("id", "word"), "id").groupBy("words")
               .agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*lead, "phrase"))
    return (leading.join(spelled, "words").withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_phrase_mining(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 leading phrases of each language in the table ``documents``."""
    return find_collocations(read_table(spark, base, "documents"))
