"""Words of many texts at once, straight from Arrow's buffers.

A batch of texts is one block of UTF-8 bytes with offsets.  Word borders, word
hashes and hashes of word windows are found for the whole block with array
operations, so no text becomes a Python string and no word a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20

_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE = _RNG.integers(0, 2**64, 16, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32


def text_pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into pieces of about ``limit`` bytes of text; a longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_block(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_block(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins and ends; NULL is an empty text."""
    if array.null_count:
        array = array.fill_null("")
    wide = pa.types.is_large_string(array.type)
    _, where, data = array.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[array.offset:array.offset + len(array) + 1]
    offsets = offsets.astype(np.int64)
    block = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return block, offsets - offsets[0]


def word_bounds(block: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE):
    """Start and end byte of every word, and the index of each text's first word (one more entry than texts)."""
    if not len(block):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = in_word[block]
    before = np.zeros(len(block), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(block)]] = False
    after = np.zeros(len(block), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_dictionary(block: np.ndarray, starts: np.ndarray, ends: np.ndarray, in_word: np.ndarray) -> pa.DictionaryArray:
    """The words that ``word_bounds`` found with the same ``in_word``, in order, each distinct text once."""
    borders = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(borders), pa.py_buffer(block[in_word[block]])).dictionary_encode()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    if not len(starts):
        return np.empty(0, np.uint64)
    if len(starts) > 1 and ends[-1] - starts[0] > PIECE_BYTES:  # a very long text: a part at a time
        cuts = np.searchsorted(starts, np.arange(starts[0], ends[-1], PIECE_BYTES))
        cuts = np.unique(np.append(cuts, len(starts)))
        return np.concatenate([word_hashes(block[starts[a]:ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a])
                               if b - a < len(starts) else _hash(block, starts, ends) for a, b in zip(cuts[:-1], cuts[1:])])
    return _hash(block, starts, ends)


def _hash(block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = PIECE_BYTES
    while size < len(block) + 1:
        size *= 2
    power, inverse = _powers(size)
    total = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[block] * power[:len(block)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``width`` words inside one text, and the index of each run's first word."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = words[:count] * _PLACE[0]
    for k in range(1, width):
        total += words[k:count + k] * _PLACE[k]
    last = np.repeat(first[1:], np.diff(first))[:count]
    at = np.flatnonzero(last - np.arange(count) >= width)
    return mix(total[at]), at


def sequence_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts with at least one but fewer than ``width`` words: the text's index and a hash of all its words."""
    counts = np.diff(first)
    texts = np.flatnonzero((counts > 0) & (counts < width))
    total = counts[texts].astype(np.uint64) * _PLACE[15]
    for k in range(width - 1):
        has = counts[texts] > k
        total[has] += words[first[texts[has]] + k] * _PLACE[k]
    return texts, mix(total)
