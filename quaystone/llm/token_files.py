"""Token ids of a corpus in compact binary files that a training job can read in order.

1. Texts become ids in their tasks; an end id closes each document.
2. The ids are counted and numbered by falling frequency, so the most frequent 256
   take one byte, the next 65,280 two, and so on.
3. Documents are sorted by id over all tasks, and each task writes one file.  A file
   is a row of blocks.  In a block, control bytes stand apart from the data: each
   holds the lengths of four numbers, so a table of 256 entries gives the place of
   every number at once.

Tasks name their files themselves and report them when done.  The list of files is
written last, so what a lost task left behind is never read.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.words import LOWER_ASCII, NOT_SPACE, text_block, text_pieces, word_dictionary
from quaystone.sources.storage import storage_path
from quaystone.sources.tables import read_table

CACHED_WORDS = 1_000_000

# Rules under which a text can be encoded word by word: no step looks across a space.
_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}]
_SPACE_FREE_PATTERNS = [r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"]

# Between an ASCII letter or digit and a sign no rule looks to the other side; an apostrophe may belong to letters.
_LETTER, _SIGN = 2, 3
_KIND = np.array([_LETTER if chr(b).isalnum() else _SIGN if 0x20 < b < 0x7F and b != 0x27 else 0 for b in range(128)]
                 + [0] * 128, np.uint8)

# For each control byte, the lengths of its four numbers.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)
_HEADER = np.dtype([("documents", "<i8"), ("ids", "<i8"), ("data", "<i8")])


def pack_numbers(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    values = np.ascontiguousarray(values, "<u4")
    size = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for border in (1 << 8, 1 << 16, 1 << 24):
        size[:len(values)] += values >= border
    control = (size.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= size[:len(values), None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack_numbers`` made these bytes of."""
    length = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    start = np.cumsum(length, dtype=np.int64) - length
    padded = np.frombuffer(data + bytes(3), np.uint8)
    values = padded[start].astype(np.uint32)
    for k in (1, 2, 3):
        at = np.flatnonzero(length > k)
        values[at] |= padded[start[at] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


class TextEncoder:
    """Ids as the tokenizer's own library makes them; where its rules allow it, each distinct word once."""

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(self.tokenizer.to_str())
        steps = (rules["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        first, rest = steps[0], steps[1:]
        self.by_word = (
            all(n in _NORMALIZERS for n in (rules["normalizer"] or {}).get("normalizers", [None]))
            and first.get("behavior") == "Removed" and first.get("invert") is True
            and first["pattern"].get("Regex") in _SPACE_FREE_PATTERNS
            and all(s["type"] == "ByteLevel" and not s["add_prefix_space"] and not s["use_regex"] for s in rest)
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
                        for t in rules["added_tokens"]))
        self.lower = self.by_word and {"type": "Lowercase"} in rules["normalizer"]["normalizers"]
        self.special = [t["content"].lower().encode() for t in rules["added_tokens"]]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Parts that can be encoded by themselves, and each text's first part.

        Parts end at spaces and, unless a text may hold a special token, between ASCII letters or digits and signs.
        """
        block, offsets = text_block(texts)
        small = LOWER_ASCII[block]
        inside = NOT_SPACE[block]
        new = np.zeros(len(block) + 1, bool)
        new[1:-1] = inside[1:] != inside[:-1]
        new[offsets] = True
        if not any(t in small.tobytes() for t in self.special):
            block, kind = small if self.lower else block, _KIND[block]
            new[1:-1] |= kind[1:] * kind[:-1] == _LETTER * _SIGN
        borders = np.flatnonzero(new)
        used = inside[borders[:-1]]
        starts, ends = borders[:-1][used], borders[1:][used]
        return word_dictionary(block, starts, ends, NOT_SPACE), np.searchsorted(starts, offsets)

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        found = [self.known.get(w) for w in words]
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(missing, self._ids([words[i] for i in missing])):
            found[i] = ids
            if len(self.known) < CACHED_WORDS:  # frequent words come first and stay
                self.known[words[i]] = ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin and end."""
        if not self.by_word:
            parts = self._ids([t or "" for t in texts.to_pylist()])
            return np.frombuffer(b"".join(parts), "<u4"), np.cumsum([0, *map(len, parts)]) // 4
        words, first = self._cut(texts)
        parts = self._ids_of_words(words.dictionary.to_pylist())
        ids, borders = np.frombuffer(b"".join(parts), "<u4"), np.cumsum([0, *map(len, parts)]) // 4
        index = words.indices.to_numpy()
        sizes = np.diff(borders)[index]
        done = np.append(0, np.cumsum(sizes))
        at = np.repeat((borders[index] - done[:-1]).astype(np.int32), sizes)
        return ids[at + np.arange(done[-1], dtype=np.int32)], done[first]


@lru_cache(maxsize=2)
def _encoder(tokenizer_path: str) -> TextEncoder:
    return TextEncoder(tokenizer_path)


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    path = re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def id_type(tokenizer_path: str, end_id: int) -> str:
    """The smallest type that holds every id of the tokenizer."""
    return "<u2" if max(_encoder(tokenizer_path).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def encode_texts(documents: DataFrame, tokenizer_path: str, end_id: int, kind: str) -> DataFrame:
    """``doc_id`` and ``ids``, the ids of each text and ``end_id`` as numbers of the type ``kind``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_path), np.array([end_id], kind).tobytes()
        for piece in text_pieces(batches, "text"):
            numbers, borders = encoder.encode(piece.column("text"))
            numbers, borders = numbers.astype(kind), borders.tolist()
            ids = [numbers[a:b].tobytes() + end for a, b in zip(borders[:-1], borders[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary")


def ids_by_frequency(encoded: DataFrame, kind: str) -> np.ndarray:
    """All ids in use, the most frequent first; there are at most as many as the tokenizer's vocabulary has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for piece in text_pieces(batches, "ids"):
            found = np.bincount(text_block(piece.column("ids"))[0].view(kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy("<u4")


def write_token_files(encoded: DataFrame, folder: str, kind: str) -> None:
    """Writes the rows of ``encode_texts`` to ``folder``, which must be new and reachable from every executor.

    Documents are in ascending order of ``doc_id`` over all files, those without an id first.  Rows that
    repeat an id follow each other, so even one id with very many rows spreads over several files.
    """
    spark = encoded.sparkSession
    encoded.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/unsorted")
    stored = spark.read.parquet(f"{folder}/unsorted")
    order = ids_by_frequency(stored, kind)
    rank = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
    rank[order] = np.arange(len(order))
    shared = spark.sparkContext.broadcast(rank)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        filesystem, root = _filesystem(folder)
        name, documents, ids = f"{uuid.uuid4().hex}.tokens", 0, 0
        filesystem.create_dir(root)
        with filesystem.open_output_stream(f"{root}/{name}") as out:
            for piece in text_pieces(batches, "ids"):
                block, offsets = text_block(piece.column("ids"))
                numbers, borders = block.view(kind), offsets // np.dtype(kind).itemsize
                control, data = pack_numbers(shared.value[numbers])
                out.write(np.array([(piece.num_rows, len(numbers), len(data))], _HEADER).tobytes())
                doc_ids = piece.column("doc_id")
                out.write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
                out.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
                out.write(np.diff(borders).astype("<i8").tobytes())
                out.write(control)
                out.write(data)
                documents, ids = documents + piece.num_rows, ids + len(numbers)
        yield pa.RecordBatch.from_pylist(
            [{"part": TaskContext.get().partitionId(), "name": name, "documents": documents, "ids": ids}])

    keys = [F.col("doc_id").asc_nulls_first(), F.col("place")]
    files = (stored.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "ids")
             .mapInArrow(write, "part long, name string, documents long, ids long"))
    files.write.parquet(f"{folder}/written")
    written = spark.read.parquet(f"{folder}/written").where("documents > 0")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    spark.createDataFrame([(bytearray(order.tobytes()),)], "ids binary").write.parquet(f"{folder}/ids_by_frequency")
    written.withColumn("first", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of every document in the files that ``write_token_files`` made.

    ``start`` is the number of ids in all documents before it.  ``ids`` are little-endian unsigned 32-bit numbers.
    """
    index = spark.read.parquet(f"{folder}/index")
    by_frequency = np.frombuffer(spark.read.parquet(f"{folder}/ids_by_frequency").first()["ids"], "<u4")
    shared = spark.sparkContext.broadcast(by_frequency)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = row["first"]
            with filesystem.open_input_stream(f"{root}/{row['name']}") as file:
                while head := file.read(_HEADER.itemsize):
                    documents, count, size = np.frombuffer(head, _HEADER)[0].tolist()
                    doc_ids = np.frombuffer(file.read(8 * documents), "<i8")
                    missing = np.frombuffer(file.read(documents), bool)
                    ends = np.cumsum(np.frombuffer(file.read(8 * documents), "<i8"))
                    ids = shared.value[unpack_numbers(file.read(-(-count // 4)), file.read(size), count)].tobytes()
                    borders = np.append(0, ends)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=missing), pa.array(start + borders[:-1]),
                         pa.array([ids[4 * a:4 * b] for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())], pa.binary())],
                        ["doc_id", "start", "ids"])
                    start += count

    files = max(1, index.count())
    return index.repartitionByRange(files, "part").mapInArrow(read, "doc_id long, start long, ids binary")


def store_token_ids(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Encodes ``documents``, writes the files to ``folder`` and returns what they hold.

    NULL and empty texts have only the end id.  Every row is a document, also one that repeats another or has
    no id.  An empty table gives files without documents and an empty result.  A text of any length is one
    document.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    kind = id_type(tokenizer_path, end_id)
    write_token_files(encode_texts(documents, tokenizer_path, end_id, kind), folder, kind)
    return read_token_files(documents.sparkSession, folder)


def run_token_files(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place, length and checksum of the ids of ``documents``, read back from its token files."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = storage_path(spark, "corpus", "tokens", uuid.uuid4().hex)
    stored = store_token_ids(read_table(spark, base, "documents"), folder, tokenizer_path)
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))
