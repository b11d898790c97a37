"""Benchmark decontamination by latent semantic retrieval.

1. One pass counts the benchmark's terms in all documents for their weights
   (inverse frequency).
2. A randomised SVD of weighted passages, those of the benchmark and of all
   documents, gives a latent space.  Each round multiplies the passages in their
   tasks and adds up one row per term.
3. Every document is read in overlapping passages of several lengths.  A passage that
   holds most of an item's words also holds one of its rarest and carries enough weight.
   It is compared with the items of which that is true, and those with a large enough
   cosine become candidates.
4. A candidate is confirmed if its longest common subsequence with the item covers
   most of the item's words and, for items that have an answer, half the answer's
   words are there.  So changed, added or dropped words do not hide a copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.groups import map_groups
from quaystone.llm.words import LOWER_ASCII, text_block, text_pieces, word_bounds, word_hashes
from quaystone.sources.tables import read_table

TERM_BITS = 20
STEP = 8

# A term that makes up more than one in so many words says next to nothing about a passage.
COMMON = 1000
PAIRS_AT_ONCE = 100_000

# Most words of a passage are among these few terms, so their counts are multiplied as a dense matrix.
FREQUENT_TERMS = 512
PASSAGES_AT_ONCE = 8192
_LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (letters, digits and non-ASCII characters) of all texts, and each text's first word."""
    block, offsets = text_block(texts)
    block = LOWER_ASCII[block]
    starts, ends, first = word_bounds(block, offsets, _LETTERS)
    return word_hashes(block, starts, ends), first


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _padded(rows: list[np.ndarray]) -> np.ndarray:
    """The rows as one matrix, filled up with -1."""
    out = np.full((len(rows), max(map(len, rows))), -1)
    for line, row in zip(out, rows):
        line[:len(row)] = row
    return out


def _spread(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of all ranges, each with the index of its range."""
    sizes = stops - starts
    index = np.repeat(np.arange(len(sizes)), sizes)
    return index, np.arange(len(index)) - (np.cumsum(sizes) - sizes - starts)[index]


def _running_sums(basis: np.ndarray, terms: np.ndarray, heads: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Running sums of the terms' vectors at the heads of blocks; blocks outside all passages count as nothing."""
    change = np.zeros(len(heads) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, stop, -1)
    used = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    sums = np.zeros((len(heads) + 1, basis.shape[1]), np.float32)
    if len(used):
        sizes = np.diff(np.append(heads, len(terms)))[used]
        _, at = _spread(heads[used], heads[used] + sizes)
        sums[used + 1] = np.add.reduceat(basis[terms[at]], np.cumsum(sizes) - sizes)
    return np.cumsum(sums, axis=0, out=sums)


def common_subsequence(places: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; bit ``i`` of ``places[word]`` is set where the item has the word."""
    full = (1 << size) - 1
    rest = full
    for word in words:
        hit = rest & places.get(word, 0)
        if hit:
            rest = ((rest + hit) | (rest - hit)) & full
    return size - rest.bit_count()


class Benchmark:
    """Items as word hashes, with term weights and, once fitted, vectors in the latent space."""

    def __init__(self, rows: pd.DataFrame):
        texts = pa.array(rows["text"], pa.large_string())
        words, first = _words(texts)
        self.items = [(i, words[a:b]) for i, a, b in zip(rows["item_id"], first[:-1], first[1:]) if b > a]
        answers = rows["answer"] if "answer" in rows else [None] * len(rows)
        given = _words(pa.array(answers, pa.large_string()))
        self.answers = [given[0][a:b] for a, b, n in zip(given[1][:-1], given[1][1:], np.diff(first)) if n]
        terms = np.unique(_terms(words))
        self.slot = np.full(2 ** TERM_BITS, -1, np.int32)
        self.slot[terms] = np.arange(len(terms))
        self.slots = [self.slot[_terms(w)] for _, w in self.items]
        self.weight = np.ones(len(terms))

    def weigh(self, counts: np.ndarray, total: int) -> None:
        self.weight = np.maximum(np.log((1 + total) / (1 + counts)) - np.log(COMMON), 0.05)
        self.energy = np.append(self.weight ** 2, 0).astype(np.float32)
        self.frequent = np.argsort(-counts, kind="stable")[:FREQUENT_TERMS]

    def image(self, passages: list[np.ndarray], basis: np.ndarray) -> np.ndarray:
        """Each passage, given by the slots of its terms, in the space that the columns of ``basis`` span."""
        return np.array([self.weight[s] @ basis[s] for s in passages]).reshape(len(passages), basis.shape[1])

    def gram_times(self, slots: np.ndarray, passage: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """The terms' products over all passages, times ``basis``.

        ``slots`` has the terms of one passage after the other and ``passage`` the number of each term's passage.
        """
        weighted, size = (basis * self.weight[:, None]).astype(np.float32), len(self.frequent)
        total, column = np.zeros(basis.shape), np.full(len(self.weight), -1)
        column[self.frequent] = np.arange(size)
        cuts = np.searchsorted(passage, np.arange(0, passage.max(initial=-1) + 1 + PASSAGES_AT_ONCE, PASSAGES_AT_ONCE))
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if start == stop:
                continue
            own, at = slots[start:stop], passage[start:stop] - passage[start]
            place, count = column[own], int(at[-1]) + 1
            dense = place >= 0
            counts = np.bincount(at[dense] * size + place[dense], minlength=count * size).reshape(count, size).astype(np.float32)
            images = counts @ weighted[self.frequent]
            own, at = own[~dense], at[~dense]
            if len(own):
                heads = np.flatnonzero(np.diff(at, prepend=-1))
                images[at[heads]] += np.add.reduceat(weighted[own], heads)
                order = np.argsort(own, kind="stable")
                heads = np.flatnonzero(np.diff(own[order], prepend=-1))
                total[own[order[heads]]] += np.add.reduceat(images[at[order]], heads)
            total[self.frequent] += counts.T @ images
        return total * self.weight[:, None]

    def fit(self, basis: np.ndarray) -> None:
        # The last row is that of words outside the benchmark.
        self.basis = np.append(basis * self.weight[:, None], np.zeros((1, basis.shape[1])), axis=0).astype(np.float32)
        latent = self.image(self.slots, basis)
        self.latent = (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)).astype(np.float32)
        self.sizes = np.array([len(w) for _, w in self.items])
        self.places = []
        for (_, words), answer in zip(self.items, self.answers):
            places: dict[int, int] = {}
            for i, word in enumerate(words.tolist()):
                places[word] = places.get(word, 0) | 1 << i
            self.places.append((places, set(answer.tolist())))

    def marks(self, covered: float) -> tuple[np.ndarray, np.ndarray]:
        """For each term, a range of places, and at each place an item that the term marks.

        An item's marks are its rarest words, so many that no passage with the share ``covered`` of its words lacks all.
        """
        slots, items = [], []
        for j, own in enumerate(self.slots):
            count = len(own) - math.ceil(covered * len(own) - 1e-9) + 1
            found = np.unique(own[np.argsort(-self.energy[own], kind="stable")[:count]])
            slots.append(found)
            items.append(np.full(len(found), j))
        slots, items = np.concatenate(slots), np.concatenate(items)
        order = np.argsort(slots, kind="stable")
        return np.searchsorted(slots[order], np.arange(len(self.weight) + 2)), items[order]

    def least_energy(self, covered: float) -> np.ndarray:
        """What a passage with the share ``covered`` of an item's words weighs at least, whichever words those are."""
        return np.array([np.sort(self.energy[s])[:math.ceil(covered * len(s) - 1e-9)].sum(dtype=float) for s in self.slots])


def _term_counts(texts: DataFrame, bench) -> tuple[np.ndarray, int]:
    """How often each benchmark term occurs in all documents, and the number of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = bench.value.slot
        total = np.zeros(len(bench.value.weight) + 1, np.int64)
        for piece in text_pieces(batches, "text"):
            total += np.bincount(slot[_terms(_words(piece.column("text"))[0])] + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array(total)], ["slot", "n"])

    rows = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(bench.value.weight) + 1)
    counts[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(float)
    return counts[1:], int(counts.sum())


def latent_basis(passages: DataFrame, bench, rank: int, rounds: int = 1, passage_words: int = 64) -> np.ndarray:
    """Leading right singular vectors of the weighted passages, by randomised subspace iteration.

    Each round sends one vector of ``rank`` numbers per term and task; terms are those of the benchmark.
    """
    spark, size = passages.sparkSession, len(bench.value.weight)
    rank = min(rank, size)
    basis = np.random.default_rng(11).standard_normal((size, rank))
    for _ in range(rounds + 1):
        shared = spark.sparkContext.broadcast(np.linalg.qr(basis)[0].astype(np.float32))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            b, total = bench.value, np.zeros(shared.value.shape)
            for piece in text_pieces(batches, "text"):
                words, first = _words(piece.column("text"))
                slots, sizes = b.slot[_terms(words)], np.diff(first)
                parts = -(-sizes // passage_words)
                passage = np.repeat(np.cumsum(parts) - parts, sizes) + (
                    np.arange(len(words)) - np.repeat(first[:-1], sizes)) // passage_words
                known = slots >= 0
                total += b.gram_times(slots[known], passage[known], shared.value)
            seen = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen, pa.int64()), pa.array([row.tobytes() for row in total[seen].astype(np.float32)], pa.binary())],
                ["slot", "vector"])

        def add(rows: pa.Table) -> pa.RecordBatch:
            total = np.sum([np.frombuffer(v, np.float32) for v in rows["vector"].to_pylist()], axis=0, dtype=np.float32)
            return pa.RecordBatch.from_arrays([rows["slot"].combine_chunks()[:1], pa.array([total.tobytes()], pa.binary())],
                                              ["slot", "vector"])

        schema = "slot long, vector binary"
        own, others = bench.value.slots, np.zeros(basis.shape)
        item = np.repeat(np.arange(len(own)), [len(s) for s in own])
        basis = bench.value.gram_times(np.concatenate(own), item, shared.value)
        for slot, vector in map_groups(passages.select("text").mapInArrow(multiply, schema), ["slot"], add, schema).collect():
            others[slot] = np.frombuffer(vector, np.float32)
        # The benchmark counts as much as all documents, however many those are.
        basis = basis / max(np.linalg.norm(basis), 1e-9) + others / max(np.linalg.norm(others), 1e-9)
    return np.linalg.qr(basis)[0]


def find_contamination(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.5, covered: float = 0.75,
                       rank: int = 64, max_items: int = 200_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``word``, ``cosine`` and ``covered`` for each document that holds a benchmark item.

    ``word`` is the first word of the best passage.  ``benchmark`` has
    ``item_id``, ``text`` and, if wanted, ``answer``; an item without one is judged by
    its text alone.  It is broadcast, so more than ``max_items`` rows
    raise an error.  Items and documents without words match nothing.  Repeated
    items are reported each, repeated documents too.  An empty side gives an
    empty result.  Other columns are ignored.  Term weights and the latent space
    come from all documents, and all are searched.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, word long, cosine double, covered double"
    rows = benchmark.select("item_id", "text", *[c for c in benchmark.columns if c == "answer"]).limit(max_items + 1).toPandas()
    if len(rows) > max_items:
        raise ValueError(f"the benchmark has more than {max_items} items")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bench = Benchmark(rows)
    if not bench.items:
        return spark.createDataFrame([], schema)
    counts, total = _term_counts(texts, spark.sparkContext.broadcast(bench))
    bench.weigh(counts, total)
    shared = spark.sparkContext.broadcast(bench)
    bench.fit(latent_basis(texts, shared, min(rank, len(bench.items))))
    shared = spark.sparkContext.broadcast(bench)
    least = 0.999 * bench.least_energy(covered)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = shared.value
        # Passages are long enough to hold an item wherever it starts; items of similar length share them.
        steps = np.ceil(2 ** (np.ceil(2 * np.log2(-(-b.sizes // STEP) + 1)) / 2)).astype(int)
        marks, marked_items = b.marks(covered)
        padded, present = _padded(b.slots), np.zeros(len(b.energy), bool)
        for piece in text_pieces(batches, "text"):
            words, first = _words(piece.column("text"))
            if not len(words):
                continue
            terms = b.slot[_terms(words)]
            place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
            heads = np.flatnonzero(place % STEP == 0)
            ends = np.append(heads, len(words))
            owner = np.repeat(np.arange(piece.num_rows), np.diff(first))[heads]
            start_of, last = (np.searchsorted(heads, first)[owner + i] for i in (0, 1))

            # Every passage that holds a mark of an item, with the item.
            at = np.flatnonzero((marks[terms + 1] > marks[terms]) & (terms >= 0))
            hit, item = _spread(marks[terms[at]], marks[terms[at] + 1])
            block, item = (np.searchsorted(heads, at, side="right") - 1)[hit], marked_items[item]
            hit, back = _spread(np.zeros(len(item), np.int64), steps[item])
            passage, item = block[hit] - back, item[hit]
            inside = passage >= start_of[block[hit]]
            passage, item = np.divmod(np.unique(passage[inside] * len(steps) + item[inside]), len(steps))
            stop = np.minimum(passage + steps[item], last[passage])
            weight = np.concatenate([[0], np.cumsum(np.add.reduceat(b.energy[terms], heads), dtype=np.float64)])
            enough = weight[stop] - weight[passage] >= least[item]
            passage, item, stop = passage[enough], item[enough], stop[enough]

            latent = _running_sums(b.basis, terms, heads, passage, stop)
            best: dict[tuple[int, int], tuple[float, float, int]] = {}
            for some in (slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(item), PAIRS_AT_ONCE)):
                seen = latent[stop[some]] - latent[passage[some]]
                cosines = (seen * b.latent[item[some]]).sum(axis=1) / np.maximum(np.linalg.norm(seen, axis=1), 1e-6)
                for i in np.flatnonzero(cosines >= cosine).tolist():
                    k, j = int(passage[some][i]), int(item[some][i])
                    start, end, size = int(heads[k]), int(ends[stop[some][i]]), int(b.sizes[j])
                    present[terms[start:end]] = True
                    present[-1] = False  # words outside the benchmark
                    shared_words = np.count_nonzero(present[padded[j]])
                    present[terms[start:end]] = False
                    if shared_words < covered * size:
                        continue
                    places, answer = b.places[j]
                    text = words[start:end].tolist()
                    share = common_subsequence(places, size, text) / size
                    if share >= covered and 2 * len(answer.intersection(text)) >= len(answer):
                        found = share, float(cosines[i]), -int(place[start])
                        best[int(owner[k]), j] = max(best.get((int(owner[k]), j), found), found)
            if best:
                hits = sorted(best.items())
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id").take(pa.array([d for (d, _), _ in hits])),
                    pa.array([int(b.items[i][0]) if not pd.isna(b.items[i][0]) else None for (_, i), _ in hits], pa.int64()),
                    pa.array([-w for _, (_, _, w) in hits], pa.int64()), pa.array([c for _, (_, c, _) in hits], pa.float64()),
                    pa.array([s for _, (s, _, _) in hits], pa.float64())], ["doc_id", "item_id", "word", "cosine", "covered"])

    return texts.mapInArrow(search, schema)


def run_contamination_search(spark: SparkSession, base: str) -> DataFrame:
    """Items of the table ``benchmark`` found in ``documents``."""
    return find_contamination(*(read_table(spark, base, t) for t in ("documents", "benchmark")))
