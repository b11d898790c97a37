"""SentencePiece encoding that keeps, for every piece, the bytes of the text it stands for.

A SentencePiece model first normalises the text: it replaces the longest
prefix found in its compiled character map, again and again.  ``Normaliser``
does so and records which source byte each normalised byte came from.  The
model's library cuts the normalised text into pieces, without normalising it
again, and every piece is projected to source bytes through that record.

Models whose pieces never hold a space after another character allow a short
cut with the same result: no piece crosses the start of a space, so a text is
cut word by word, each distinct word once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.words import text_pieces
from quaystone.sources.tables import read_table

SPACE = "▁"
CACHED_WORDS = 600_000
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


class CharacterMap:
    """A model's compiled map from character sequences to their replacements.

    It holds the size of a double-array trie in bytes, the trie (32-bit units),
    and the replacements, each ended by a zero byte.  A unit's low byte is its
    label, bit 8 tells that a sequence ends here, and bits 10 to 30 lead to the
    children, in steps of 256 if bit 9 is set.  A sequence's value is where its
    replacement starts.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, start: int) -> tuple[bytes, int] | None:
        """The replacement of the longest mapped sequence at ``start`` and where that sequence ends."""
        units, found = self.units, None
        if not units:
            return None
        children = _children(0, units[0])
        for place in range(start, len(text)):
            node = children ^ text[place]
            unit = units[node]
            if unit & 0x800000FF != text[place]:
                break
            children = _children(node, unit)
            if unit & 0x100:
                found = units[children] & 0x7FFFFFFF, place + 1
        if found is None:
            return None
        return self.replacements[found[0]:self.replacements.index(0, found[0])], found[1]


def _children(node: int, unit: int) -> int:
    return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class Normaliser:
    """Normalises texts by a model's rules and tells where each normalised byte came from.

    ``kept`` are sequences that the model defines as pieces of their own; they are never replaced.
    """

    def __init__(self, rules, kept: list[str] = ()):
        self.map, self.rules = CharacterMap(rules.precompiled_charsmap), rules
        self.space = SPACE if rules.escape_whitespaces else " "
        longest_first = sorted((k.encode() for k in kept), key=len, reverse=True)
        self.kept = re.compile(b"|".join(map(re.escape, longest_first))) if kept else None
        self.only_spaces = not (self.map.units or kept or rules.remove_extra_whitespaces)

    def _step(self, raw: bytes, at: int) -> tuple[bytes, int, bool]:
        """What stands for the sequence at ``at``, where that ends, and whether it was replaced."""
        kept = self.kept.match(raw, at) if self.kept else None
        if kept:
            return kept[0], kept.end(), False
        mapped = self.map.longest(raw, at)
        if mapped:
            return *mapped, True
        end = at + 1
        while end < len(raw) and raw[end] & 0xC0 == 0x80:
            end += 1
        return raw[at:end], end, False

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source byte where that began."""
        raw, wide = text.encode(), len(self.space.encode())
        if not raw:
            return "", np.zeros(1, np.int32)
        if self.only_spaces:
            prefix = self.rules.add_dummy_prefix
            width = np.where(np.frombuffer(raw, np.uint8) == 0x20, wide, 1)
            source = np.repeat(np.arange(len(raw), dtype=np.int32), width)
            source = np.concatenate([np.zeros(wide * prefix, np.int32), source, np.array([len(raw)], np.int32)])
            return self.space * prefix + text.replace(" ", self.space), source
        return self._stepwise(raw, wide)

    def _stepwise(self, raw: bytes, wide: int) -> tuple[str, np.ndarray]:
        squeeze, space = self.rules.remove_extra_whitespaces, self.space.encode()
        out, source, at = bytearray(), array("i"), 0
        while squeeze and at < len(raw) and self._step(raw, at)[0] == b" ":
            at = self._step(raw, at)[1]
        if at == len(raw):
            return "", np.array([at], np.int32)
        if self.rules.add_dummy_prefix:
            out += space
            source.extend([at] * wide)
        after_space = squeeze
        while at < len(raw):
            new, end, replaced = self._step(raw, at)
            skipped = len(new) - len(new.lstrip(b" ")) if after_space else 0
            for k in range(skipped, len(new)):
                blank = new[k] == 0x20
                out += space if blank else new[k:k + 1]
                source.extend([at if replaced else at + k] * (wide if blank else 1))
            if squeeze and len(new) > skipped:
                after_space = new.endswith(b" ")
            at = end
        while squeeze and out.endswith(space):
            del out[-wide:]
            at = source[-wide]
            del source[-wide:]
        source.append(at)
        return out.decode(), np.frombuffer(source, np.int32)


class PieceEncoder:
    """Ids of the pieces of a text, equal to those of the model's library, and the source bytes of each piece.

    Models that put the space of a word behind it are not supported.
    """

    def __init__(self, model_path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models with spaces behind their words are not supported")
        rules, kind = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        kept = [p.piece for p in proto.pieces if p.type == kind.USER_DEFINED]
        self.normalise = Normaliser(sentencepiece_model_pb2.NormalizerSpec.FromString(rules.SerializeToString()), kept)
        self.by_word = (
            rules.add_dummy_prefix and rules.escape_whitespaces and not kept
            and not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
            and any(p.type == kind.BYTE for p in proto.pieces))
        # Bytes of normalised text that a piece takes; the unknown piece takes what the library says.
        self.width = np.array([1 if p.type == kind.BYTE else 0 if p.type == kind.UNKNOWN else len(p.piece.encode())
                               for p in proto.pieces])
        rules.Clear()
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        """Words of a normalised text, without the first space before each."""
        words = text.split(SPACE)[1:]
        return [w[1:] for w in _WORD.findall(text)] if "" in words else words

    def _learn(self, words: set[str]) -> None:
        new = list(words)
        for word, ids in zip(new, self.cutter.encode([SPACE + w for w in new], num_threads=1)):
            self.known[word] = array("i", ids).tobytes()

    def _whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self.cutter.encode(text, return_type="proto").pieces
        ids = np.array([p.id for p in found], np.int32)
        width = self.width[ids] if len(ids) else np.zeros(0, np.int64)
        return ids, np.where(width == 0, np.array([p.end - p.begin for p in found], np.int64), width)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text: ids, first bytes and end bytes of its pieces, an end id last."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        normal = [self.normalise(t) for t in texts]
        cut = [self._words(t) if self.by_word else None for t, _ in normal]
        new = {w for words in cut if words for w in words} - self.known.keys()
        if new:
            self._learn(new)
        for text, (normalised, source), words in zip(texts, normal, cut):
            if words is None:
                ids, width = self._whole(normalised)
            else:
                ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
                width = self.width[ids]
            borders = source[np.append(0, np.cumsum(width))]
            size = len(text.encode())
            yield np.append(ids, self.model.eos_id()), np.append(borders[:-1], size), np.append(borders[1:], size)


@lru_cache(maxsize=2)
def _encoder(model_path: str) -> PieceEncoder:
    return PieceEncoder(model_path)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()),
                                    pa.array(np.concatenate(parts), pa.int32()))


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids``, ``piece_starts``, ``piece_ends`` (bytes of the text's UTF-8) and ``decoded``.

    ``ids`` end with the model's end id, whose range is empty.  ``decoded`` is
    what the model's library makes of the ids.  NULL counts as an empty text,
    which has only the end id.  Every row is encoded by itself, so repeated
    rows give equal results; columns other than ``doc_id`` and ``text`` are
    ignored.  ``model_path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        for piece in text_pieces(batches, "text"):
            texts = [t or "" for t in piece.column("text").to_pylist()]
            ids, starts, ends = zip(*encoder.encode(texts))
            decoded = [encoder.model.decode(i.tolist()) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), _lists(ids), _lists(starts), _lists(ends), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "piece_starts", "piece_ends", "decoded"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, piece_starts array<int>, piece_ends array<int>, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Number of ids, digests of the ids and of the decoded text, and the bytes that pieces cover, per document."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
        F.element_at("piece_ends", -1).cast("long").alias("n_bytes"))


def run_piece_encoding(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Digests of the encoded and decoded texts of ``documents``; the model defaults to one in TOKENIZER_DIR."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_digests(encode_documents(read_table(spark, base, "documents"), model_path))
