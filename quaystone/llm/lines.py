"""Line deduplication with overlapping windows of three lines.

Lines are compared in windows of consecutive lines, so a passage that several
documents share is found while single lines that merely recur stay.  The first
occurrence of a window, by document id and position, is kept.  Later ones mark
the lines they cover, overlapping marks merge, and marked lines are removed.

A line of more than ``wrap_words`` words counts as several lines, so a long
paragraph has windows of its own.  The words themselves say where it is cut, so
a passage is cut alike wherever it stands in a paragraph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.words import _PLACE, mix, text_block, text_pieces, window_hashes, word_bounds, word_hashes
from quaystone.sources.tables import read_table

NEWLINE = 0x0A

# A long line is cut before each word whose hash is the smallest among so many words on either side.
AROUND = 4


def _cuts(words: np.ndarray, heads: np.ndarray, wrap_words: int) -> np.ndarray:
    """First words of all lines, with lines of more than ``wrap_words`` words cut into pieces of at most that length."""
    sizes = np.diff(np.append(heads, len(words)))
    place, size = np.arange(len(words)) - np.repeat(heads, sizes), np.repeat(sizes, sizes)
    at = np.flatnonzero((size > wrap_words) & (place > AROUND) & (size - place > AROUND))
    for k in range(1, AROUND + 1):
        at = at[(words[at] < words[at - k]) & (words[at] <= words[at + k])]
    heads = np.union1d(heads, at)
    sizes = np.diff(np.append(heads, len(words)))
    place, size = np.arange(len(words)) - np.repeat(heads, sizes), np.repeat(sizes, sizes)
    # Where no word stands out, as in one word repeated, short pieces of equal length follow each other.
    return np.flatnonzero((place == 0) | (size > wrap_words) & (place % (2 * AROUND) == 0))


def line_starts(texts: pa.Array, wrap_words: int):
    """The texts' bytes, their offsets, the first byte and hash of each (wrapped) line, and each text's first line.

    Lines without a word have no entry; their bytes belong to the line before.
    """
    block, offsets = text_block(texts)
    starts, ends, first = word_bounds(block, offsets)
    if not len(starts):
        return block, offsets, starts, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    words = word_hashes(block, starts, ends)
    line = np.searchsorted(np.flatnonzero(block == NEWLINE), starts)
    new = np.append(True, line[1:] != line[:-1])
    new[first[:-1][first[:-1] < len(starts)]] = True
    heads = _cuts(words, np.flatnonzero(new), wrap_words)
    place = np.arange(len(starts)) - np.repeat(heads, np.diff(np.append(heads, len(starts))))
    turn = _PLACE[place % len(_PLACE)] * (np.uint64(2) * place.astype(np.uint64) + np.uint64(1))
    return block, offsets, starts[heads], mix(np.add.reduceat(words * turn, heads)), np.searchsorted(heads, first)


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which windows have an equal one before them in the same text."""
    order = np.lexsort((hashes, owner))
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = (np.diff(owner[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])
    return again


def _line_windows(documents: DataFrame, window: int, wrap_words: int) -> DataFrame:
    """``doc_id`` and hash of the distinct windows of each text, and a row with a NULL hash for texts that repeat one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, "text"):
            _, _, _, lines, first = line_starts(piece.column("text"), wrap_words)
            hashes, at = window_hashes(lines, first, window)
            owner = np.searchsorted(first, at, side="right") - 1
            again = _repeats(hashes, owner)
            repeating = np.unique(owner[again])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(np.append(owner[~again], repeating))),
                 pa.array(np.append(hashes[~again].view(np.int64), np.zeros(len(repeating), np.int64)),
                          mask=np.arange(len(at) - again.sum() + len(repeating)) >= len(at) - again.sum())],
                ["doc_id", "window_hash"])

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, window_hash long")


def remove_repeated_lines(documents: DataFrame, window: int = 3, wrap_words: int = 24) -> DataFrame:
    """All rows and columns of ``documents``, ``text`` without repeated passages, and ``lines_removed``.

    A text with fewer than ``window`` lines, an empty text and NULL stay as they
    are.  Of equal texts the one with the smallest ``doc_id`` stays whole; the
    others lose all lines and become empty.  Rows that repeat an id are one
    document: none removes a passage of another, and equal texts stay equal.  A
    row without an id takes no part and stays.
    Columns of any other name pass through, but for one named ``lines_removed``.
    """
    documents = documents.drop("lines_removed")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    windows = _line_windows(texts, window, wrap_words).checkpoint()
    shared = (windows.where("window_hash is not null").groupBy("window_hash")
              .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id"))
    later = (windows.join(shared.select("window_hash", "first_id"), "window_hash").where("doc_id > first_id")
             .select("doc_id", "window_hash").union(windows.where("window_hash is null")))
    marked = later.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("window_hash").alias("_windows"))
    carried = F.struct(*[c for c in documents.columns if c != "text"])
    rows = documents.select(F.col("doc_id").cast("long").alias("_key"), carried.alias("_row"), "text").join(
        marked, F.col("_key") == F.col("_id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, texts = np.zeros(batch.num_rows, np.int32), batch.column("text")
            marked = np.flatnonzero(batch.column("windows").is_valid().to_numpy(zero_copy_only=False)).tolist()
            if marked:
                texts = texts.to_pylist()
            for i in marked:
                block, _, starts, lines, first = line_starts(pa.array([texts[i]], pa.string()), wrap_words)
                hashes, at = window_hashes(lines, first, window)
                elsewhere = batch.column("windows")[i].values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                gone = at[np.isin(hashes, elsewhere) | _repeats(hashes, np.zeros(len(at), np.int64))]
                if not len(gone):
                    continue
                keep = np.ones(len(starts), bool)
                for k in range(window):
                    keep[gone + k] = False
                borders = np.append(starts, len(block))
                borders[0] = 0
                left = b"".join(block[borders[j]:borders[j + 1]].tobytes() for j in np.flatnonzero(keep))
                texts[i] = (left if keep[-1] else left.rstrip()).decode()
                removed[i] = len(keep) - keep.sum()
            if marked:
                texts = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts, pa.array(removed)],
                                             ["row", "text", "lines_removed"])

    others = [c for c in documents.columns if c != "text"]
    row_type = documents.select(F.struct(*others).alias("row")).schema["row"].dataType.simpleString()
    cleaned = rows.select(F.col("_row").alias("row"), "text", F.col("_windows").alias("windows")).mapInArrow(
        cut, f"row {row_type}, text string, lines_removed int")
    columns = [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns]
    return cleaned.select(*columns, "lines_removed")


def run_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """The table ``documents`` without the passages that repeat in it."""
    return remove_repeated_lines(read_table(spark, base, "documents"))
