"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product
of its letters' vectors, each rotated by its place.  Adding the trigrams of all
texts of a language gives the language's prototype, adding those of a text the
text's profile, and the prototype with the largest cosine names the language.
What all languages have in common is taken off both sides first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.words import text_pieces
from quaystone.sources.tables import read_table

DIMENSIONS = 512
_CODE_BITS = 6
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """The code of each character (0 for what is no letter), and the letters' vectors for each place."""
    codes = np.zeros(0x110000, np.uint8)
    letters = np.array([i for i in range(0x110000) if not 0xD800 <= i < 0xE000 and chr(i).isalpha()])
    codes[letters] = 27 + letters % 37
    codes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (2 ** _CODE_BITS, DIMENSIONS))
    return codes, [np.roll(vectors, place, axis=1) for place in (2, 1, 0)]


def _vectors(trigrams: np.ndarray) -> np.ndarray:
    _, places = _tables()
    one, two, three = trigrams >> 12, trigrams >> 6 & 63, trigrams & 63
    return (places[0][one] * places[1][two] * places[2][three]).astype(np.float32)


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigrams of each text with their counts: the text's index, the trigram, how often.

    A run of characters that are no letters counts as one gap between words.
    """
    codes, _ = _tables()
    parts, owners = [], []
    for i, text in enumerate(texts):
        if not text:
            continue
        letters = codes[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)].astype(np.uint32)
        letters = letters[np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))]
        if letters.any():
            parts.append(letters[:-2] << 12 | letters[1:-1] << 6 | letters[2:])
            owners.append(i)
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    owner = np.repeat(np.array(owners, np.uint64), [len(p) for p in parts])
    joined = np.sort(owner << np.uint64(18) | np.concatenate(parts))
    new = np.flatnonzero(np.append(True, joined[1:] != joined[:-1]))
    counts = np.diff(np.append(new, len(joined)))
    return (joined[new] >> np.uint64(18)).astype(np.int64), (joined[new] & np.uint64(2 ** 18 - 1)).astype(np.int64), counts


def language_prototypes(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their prototypes, from all rows of ``labelled`` (``text``, ``lang``).

    Tasks send one vector per language, so the size depends on the number of languages alone.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for piece in text_pieces(batches, "text"):
            langs = np.array(piece.column("lang").to_pylist(), object)
            owner, trigram, count = _trigrams(piece.column("text").to_pylist())
            for lang in set(langs):
                own = (langs == lang)[owner]
                total = np.bincount(trigram[own], count[own])
                used = np.flatnonzero(total)
                if len(used):
                    vector = np.append(total[used].astype(np.float32) @ _vectors(used), total.sum())
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(vector)), pa.array(range(len(vector)), pa.int32()), pa.array(vector)],
                ["lang", "place", "value"])

    rows = (labelled.where("lang is not null").select("lang", "text")
            .mapInArrow(bundle, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    if not len(rows):
        return [], np.empty((0, DIMENSIONS))
    table = rows.pivot(index="lang", columns="place", values="value").sort_index()
    values = table.to_numpy()
    return table.index.tolist(), values[:, :-1] / values[:, -1:]


def identify_languages(documents: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, from the cosine) for every row.

    ``und`` with score 0 stands for NULL, for a text without letters, and for
    every text if no language was learned.  Equal texts get equal results, and
    equal cosines the language first in the alphabet.  Only ``doc_id`` and
    ``text`` are read.
    """
    shared = prototypes.mean(axis=0) if len(languages) > 1 else np.zeros(DIMENSIONS)
    centred = prototypes - shared
    centred = (centred / np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, "text"):
            best, score = np.full(piece.num_rows, UNKNOWN, object), np.zeros(piece.num_rows)
            owner, trigram, count = _trigrams(piece.column("text").to_pylist())
            if len(owner) and languages:
                used, place = np.unique(trigram, return_inverse=True)
                vectors = _vectors(used)
                borders = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])).tolist()
                for a, b in zip(borders, [*borders[1:], len(owner)]):
                    share = (count[a:b] / count[a:b].sum()).astype(np.float32)
                    profile = share @ vectors[place[a:b]] - shared
                    cosines = centred @ profile / max(np.linalg.norm(profile), 1e-12)
                    best[owner[a]] = languages[int(np.argmax(cosines))]
                    score[owner[a]] = min(1.0, max(0.0, (1 + float(cosines.max())) / 2))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(best, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the quarter of all ids that training leaves out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_language_identification(spark: SparkSession, base: str) -> DataFrame:
    """Languages of all ``documents``, learned from the labelled rows outside the held-out quarter."""
    documents = read_table(spark, base, "documents")
    languages, prototypes = language_prototypes(documents.where(~held_out()))
    found = identify_languages(documents, languages, prototypes)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
