"""Near-duplicate documents: an exact Jaccard self-join on word n-grams over prefix trees.

Two documents link when their sets of distinct n-word shingles have a Jaccard
similarity of at least ``percent``.  The join loses no link:

1. One pass counts all shingles by the leading bits of their hash.  The counts
   give every shingle its place in one global order, common shingles first.
2. Documents with equal sets are folded into the one with the smallest id.
3. A linked pair shares a shingle among the rarest ``|set| - ceil(t |set|) + 1``
   of each side.  Only those are shuffled.  Documents that share one are put
   into the block of the smallest document that has it.
4. A parity bitmap of each set shows which members of a block cannot link with
   any other; they leave it before any text is moved.  The rest of the block is
   joined in a prefix tree of its ordered sets.  Sets with a
   common start share the work on it, and a subtree is left as soon as the
   shingles that remain cannot reach the needed overlap, or when everything in
   it already belongs to the probing document's group.
5. The links found give the connected components.

A block larger than ``cell_shingles`` is cut into chunks ordered by set size,
and pairs of chunks whose sizes can match are joined as cells, so no task holds
more than two chunks, however many near copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaystone.llm.components import connected_components
from quaystone.llm.groups import map_groups
from quaystone.llm.words import (LOWER_ASCII, sequence_hashes, text_block, text_pieces, window_hashes, word_bounds,
                                 word_hashes)
from quaystone.sources.tables import read_table

ORDER_BITS = 16
_LOW = np.uint64(2 ** (64 - ORDER_BITS) - 1)
_SHIFT = np.uint64(64 - ORDER_BITS)


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block of texts, and where each text's own begin."""
    block, offsets = text_block(texts)
    block = LOWER_ASCII[block]
    starts, ends, first = word_bounds(block, offsets)
    words = word_hashes(block, starts, ends)
    hashes, at = window_hashes(words, first, width)
    short, whole = sequence_hashes(words, first, width)
    border = np.searchsorted(at, first)
    if len(short):
        hashes = np.insert(hashes, border[short], whole)
        more = np.zeros(len(first), np.int64)
        more[short + 1] = 1
        border = border + np.cumsum(more)
    return hashes, border


def _ordered(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The distinct shingles of one text in the global order, as numbers that sort in that order."""
    return np.unique(place[hashes >> _SHIFT] | (hashes & _LOW))


def global_order(texts: DataFrame, width: int) -> np.ndarray:
    """Where the shingles of each hash bucket stand in the global order; its size is fixed by ``ORDER_BITS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 ** ORDER_BITS, np.int64)
        for piece in text_pieces(batches, "text"):
            total += np.bincount((_shingles(piece.column("text"), width)[0] >> _SHIFT).astype(np.int64),
                                 minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = (texts.select("text").mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(2 ** ORDER_BITS, np.int64)
    total[counts["bucket"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    place = np.empty(2 ** ORDER_BITS, np.uint64)
    place[np.argsort(-total, kind="stable")] = np.arange(2 ** ORDER_BITS, dtype=np.uint64) << _SHIFT
    return place


def _signatures(texts: DataFrame, place, width: int, percent: int) -> DataFrame:
    """Per row: set size, a digest of the set, and its rarest shingles, one of which every linked set shares."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = place.value
        for piece in text_pieces(batches, "text"):
            hashes, border = _shingles(piece.column("text"), width)
            sizes, one, two, rare, parity = [], [], [], [], []
            for start, stop in zip(border[:-1].tolist(), border[1:].tolist()):
                own = _ordered(hashes[start:stop], order)
                size = len(own)
                sizes.append(size)
                one.append(np.add.reduce(own * (own >> np.uint64(7) | np.uint64(1))) if size else 0)
                two.append(np.bitwise_xor.reduce(own * np.uint64(0x94D049BB133111EB) ^ own >> np.uint64(33)) if size else 0)
                parity.append(_parity(own))
                rare.append(own[size - (size - -(-size * percent // 100) + 1):] if size else own)
            lengths = np.cumsum([0, *map(len, rare)])
            flat = np.concatenate(rare).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(np.array(one, np.uint64).view(np.int64)), pa.array(np.array(two, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat)),
                pa.array(parity, pa.binary()),
            ], ["doc_id", "n_shingles", "digest_1", "digest_2", "rare", "parity"])

    return texts.mapInArrow(
        describe, "doc_id long, n_shingles long, digest_1 long, digest_2 long, rare array<long>, parity binary")


class PrefixTree:
    """Ordered sets as a tree whose nodes hold the shingles from one depth to the next.

    Depths double, and sets that agree down to a depth share all nodes above
    it.  A probe goes down level by level, carrying its overlap with every node
    that is still open.
    """

    FIRST_DEPTH = 32

    def __init__(self, sets: list[np.ndarray]):
        self.order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()))
        self.sizes = np.array([len(sets[i]) for i in self.order])
        known, flat = np.unique(np.concatenate([sets[i] for i in self.order]), return_inverse=True)
        self.marked = np.zeros(len(known), np.int32)
        self.sets = np.split(flat, np.cumsum(self.sizes)[:-1])
        common = np.zeros(len(sets), np.int64)
        for i in range(1, len(sets)):
            n = min(self.sizes[i - 1], self.sizes[i])
            differ = np.flatnonzero(self.sets[i - 1][:n] != self.sets[i][:n])
            common[i] = differ[0] if len(differ) else n
        self.levels = []
        start, stop, node_of = 0, self.FIRST_DEPTH, np.zeros(len(sets), np.int64)
        while (inside := np.flatnonzero(self.sizes > start)).size:
            new = common[inside] < stop
            new[0] = True
            heads = np.flatnonzero(new)
            first = inside[heads]
            parts = [self.sets[i][start:stop] for i in first]
            lengths = np.array([len(x) for x in parts])
            ends_here = self.sizes[inside] == np.repeat(start + lengths, np.diff(np.append(heads, len(inside))))
            parent = node_of[first]
            node_of[inside] = np.cumsum(new) - 1
            self.levels.append({
                "parent": parent, "shingles": np.concatenate(parts), "length": lengths,
                "start": np.cumsum(lengths) - lengths, "depth": start + lengths, "first": first,
                "end": inside[np.append(heads[1:], len(inside)) - 1] + 1, "last": np.array([x[-1] for x in parts]),
                "whole": np.add.reduceat(ends_here.astype(np.int64), heads),
                "least": np.minimum.reduceat(self.sizes[inside], heads),
                "most": np.maximum.reduceat(self.sizes[inside], heads),
            })
            start, stop = stop, 2 * stop

    def _matches(self, own: np.ndarray, wanted: np.ndarray, percent: int) -> list[int]:
        """The ``wanted`` sets that link with the set ``own``."""
        size, found = len(own), []
        before = np.concatenate([[0], np.cumsum(wanted)])
        overlap = np.zeros(1, np.int64)
        alive = np.ones(1, bool)
        for level in self.levels:
            at = np.flatnonzero(alive[level["parent"]] & (before[level["end"]] > before[level["first"]]))
            alive = np.zeros(len(level["parent"]), bool)
            if not len(at):
                break
            length = level["length"][at]
            border = np.cumsum(length) - length
            places = np.arange(length.sum()) + np.repeat(level["start"][at] - border, length)
            total = overlap[level["parent"][at]] + np.add.reduceat(self.marked[level["shingles"][places]], border)
            left = np.minimum(level["most"][at] - level["depth"][at],
                              size - np.searchsorted(own, level["last"][at], side="right"))
            open_ = (100 + percent) * (total + left) >= percent * (size + level["least"][at])
            # Sets that end at this depth come first in their node; longer ones may go on below it.
            linked = at[(100 + percent) * total >= percent * (size + level["depth"][at])]
            for first, whole in zip(level["first"][linked].tolist(), level["whole"][linked].tolist()):
                found.extend(range(first, first + whole))
            overlap = np.zeros(len(alive), np.int64)
            overlap[at] = total
            alive[at[open_ & (level["most"][at] > level["depth"][at])]] = True
        return found

    def links(self, percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
        """Links that join all linked sets into groups; with ``side`` only sets of different sides are compared."""
        group, found = np.arange(len(self.sets)), []
        side = None if side is None else side[self.order]
        for i, own in enumerate(self.sets[:-1]):
            wanted = group != group[i]
            wanted[:i] = False
            if side is not None:
                wanted &= side != side[i]
            if not wanted.any():
                continue
            self.marked[own] = 1
            for j in self._matches(own, wanted, percent):
                if wanted[j] and group[j] != group[i]:
                    found.append((int(self.order[i]), int(self.order[j])))
                    group[group == group[j]] = group[i]
            self.marked[own] = 0
        return found


def _parity(own: np.ndarray) -> bytes:
    """One bit per hash slot, flipped by each shingle that falls there; as many slots as the set is large."""
    slots = 64
    while slots < len(own):
        slots *= 2
    bits = np.bincount((own & np.uint64(slots - 1)).astype(np.int64), minlength=slots).astype(np.uint8) & 1
    return np.packbits(bits, bitorder="little").tobytes()


def may_link(sizes: np.ndarray, parities: list[bytes], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """Which sets have a partner that they may link with.

    Two parities differ in no more bits than the sets in shingles, so a pair
    with too many differing bits cannot link.  Halves of a longer parity fold
    into one of half its length.
    """
    keep = np.zeros(len(sizes), bool)
    width = np.array([len(p) for p in parities])
    for w in np.unique(width):
        here = np.flatnonzero((width == w) | (width == 2 * w))
        bits = np.stack([np.frombuffer(parities[i][:w], np.uint64) if width[i] == w else
                         np.frombuffer(parities[i][:w], np.uint64) ^ np.frombuffer(parities[i][w:], np.uint64)
                         for i in here])
        for k in np.flatnonzero(width[here] == w):
            near = (100 + percent) * np.bitwise_count(bits ^ bits[k]).sum(axis=1, dtype=np.int64) <= (
                100 - percent) * (sizes[here] + sizes[here[k]])
            near[k] = False
            if side is not None:
                near &= side[here] != side[here[k]]
            if near.any():
                keep[here[k]] = True
                keep[here[near]] = True
    return keep


def _blocks(rare: DataFrame) -> DataFrame:
    """``block, doc_id``: for each shingle that several documents have among their rarest, the smallest of them."""
    entries = rare.select("doc_id", "n_shingles", F.explode("rare").alias("shingle"))
    shared = entries.withColumn("block", F.min("doc_id").over(Window.partitionBy("shingle")))
    members = shared.where("doc_id <> block").select("block", "doc_id", "n_shingles").distinct()
    return members


def _cells(members: DataFrame, sizes: DataFrame, percent: int, cell_shingles: int) -> DataFrame:
    """Places every member of a block into the cells that compare it.

    A block is cut into chunks by set size; a cell is one chunk, or two whose
    set sizes can match (``side`` tells them apart).
    """
    heads = members.select("block").distinct().join(sizes.withColumnRenamed("doc_id", "block"), "block")
    members = members.union(heads.select("block", F.col("block").alias("doc_id"), "n_shingles"))
    by_size = Window.partitionBy("block").orderBy("n_shingles", "doc_id")
    chunked = members.withColumn(
        "chunk", F.floor(F.sum("n_shingles").over(by_size) / F.lit(cell_shingles)).cast("long"))
    spans = chunked.groupBy("block", "chunk").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    later = spans.select("block", F.col("chunk").alias("other"), F.col("least").alias("other_least"))
    cells = spans.join(later, "block").where(
        (F.col("chunk") <= F.col("other")) & (100 * F.col("most") >= percent * F.col("other_least"))
    ).select("block", "chunk", "other")
    seats = cells.select("*", F.col("chunk").alias("seat"), F.lit(0).alias("side")).union(
        cells.where("chunk < other").select("*", F.col("other"), F.lit(1)))
    return seats.join(chunked.select("block", F.col("chunk").alias("seat"), "doc_id"), ["block", "seat"]).drop("seat")


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80,
                          cell_shingles: int = 1_000_000) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id its links lead to.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of non-space characters, with A-Z lower-cased.  A text with
    fewer than ``width`` words has its whole word sequence as its one shingle.
    A text without words, an empty text and NULL have no shingles, link with
    nothing and keep their own id.  Repeated rows are copies.  A row without an id is returned with its set size and
    no component.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    place = spark.sparkContext.broadcast(global_order(texts, width))
    rows = _signatures(texts, place, width, percent).checkpoint()
    digest = ["n_shingles", "digest_1", "digest_2"]
    filled = rows.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    first = filled.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    members = _blocks(first).checkpoint()
    placed = _cells(members, first.select("doc_id", "n_shingles").distinct(), percent, cell_shingles)

    def drop_lonely(cell: pa.Table) -> pa.RecordBatch | None:
        side = cell["side"].to_numpy()
        keep = may_link(cell["n_shingles"].to_numpy(), cell["parity"].to_pylist(), percent, side if side.any() else None)
        if not keep.any():
            return None
        return cell.select([*cell_key, "side", "doc_id"]).filter(pa.array(keep)).combine_chunks().to_batches()[0]

    def join_cell(cell: pa.Table) -> pa.RecordBatch:
        order, side, ids = place.value, cell["side"].to_numpy(), cell["doc_id"].to_numpy()
        hashes, border = _shingles(cell["text"].combine_chunks(), width)
        sets = [_ordered(hashes[a:b], order) for a, b in zip(border[:-1], border[1:])]
        found = np.array(PrefixTree(sets).links(percent, side if side.any() else None), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], ["a", "b"])

    cell_key = ["block", "chunk", "other"]
    parities = first.select("doc_id", "n_shingles", "parity").dropDuplicates(["doc_id"])
    near = map_groups(placed.join(parities, "doc_id"), cell_key, drop_lonely,
                      "block long, chunk long, other long, side int, doc_id long")
    links = map_groups(near.join(texts, "doc_id"), cell_key, join_cell, "a long, b long")
    groups = connected_components(links)

    same = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        *digest, F.coalesce("component", "first_id").alias("of_class"))
    ids = rows.select("doc_id", *digest)
    result = ids.join(same, digest, "left")
    return result.select("doc_id", "n_shingles", F.coalesce("of_class", "doc_id").alias("component_id"))


def run_near_duplicate_groups(spark, base: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents`` under ``base``."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
