"""Secret scan: long tokens are candidates, a random forest trained on labelled findings drops the false ones.

The forest sees how long a candidate is, how its characters follow each other,
how much of it consists of known words, the path it was found under and the words
next to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystone.llm.words import text_pieces

_CANDIDATE = re.compile(r"[A-Za-z0-9_+/=.-]{16,}")
_KEY = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*=(?!=|$)")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_NEAR = re.compile(r"\w+|[=:]")
CONTEXT_CHARS = 48
PATH_SLOTS, WORD_SLOTS = 8, 32
FINDING = "doc_id long, path string, start long, value string, before string, after string"


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Every token of 16 or more characters with a digit, with its place in the text and what stands around it.

    In ``name=value`` the value is the candidate if it has a digit, and the name stands before it.
    ``path`` names the column that tells where a document comes from.  NULL and
    empty texts have no candidates, a token that occurs twice is two candidates,
    and columns other than ``doc_id``, ``text`` and ``path`` are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, "text"):
            rows = []
            for doc, source, text in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "path", "text"))):
                for m in _CANDIDATE.finditer(text or ""):
                    if _DIGIT.search(m[0]):
                        key = _KEY.match(m[0])
                        start = m.start() + (key.end() if key and _DIGIT.search(m[0], key.end()) else 0)
                        rows.append((doc, source, start, text[start:m.end()], text[max(0, start - CONTEXT_CHARS):start],
                                     text[m.end():m.end() + CONTEXT_CHARS]))
            if rows:
                names = ("doc_id", "path", "start", "value", "before", "after")
                types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(path).cast("string").alias("path"),
                            "text").mapInArrow(find, FINDING)


def _kind(character: str) -> int:
    return 0 if character.isdigit() else 1 if character.islower() else 2 if character.isupper() else 3


def describe(value: str, path: str, before: str, after: str, words: set[str], pairs: dict[str, float]) -> list[float]:
    """The forest's features of one candidate."""
    size, kinds = len(value), [_kind(c) for c in value]
    letters = _WORD.findall(value.lower())
    known = sum(len(w) for w in letters if w in words)
    following = [a + b for w in letters for a, b in zip(w, w[1:])]
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(value).values())
    features = [
        float(size), entropy, sum(a != b for a, b in zip(kinds, kinds[1:])) / size, *(kinds.count(k) / size for k in range(4)),
        known / size, sum(pairs.get(p, -9.0) for p in following) / max(1, len(following))]
    slots = [0.0] * (PATH_SLOTS + 2 * WORD_SLOTS)
    slots[crc32((path or "").encode()) % PATH_SLOTS] = 1.0
    for word in _NEAR.findall(before.lower())[-3:]:
        slots[PATH_SLOTS + crc32(word.encode()) % WORD_SLOTS] = 1.0
    for word in _NEAR.findall(after.lower())[:2]:
        slots[PATH_SLOTS + WORD_SLOTS + crc32(word.encode()) % WORD_SLOTS] = 1.0
    return features + slots


def _with_features(findings: DataFrame, words: set[str], pairs: dict[str, float]) -> DataFrame:
    known = findings.sparkSession.sparkContext.broadcast((words, pairs))

    @F.pandas_udf("array<double>")
    def features(value, path, before, after):
        import pandas as pd

        return pd.Series([describe(*row, *known.value) for row in zip(value, path.fillna(""), before, after)])

    text = [F.coalesce(F.col(c), F.lit("")) for c in ("value", "path", "before", "after")]
    return findings.withColumn("features", array_to_vector(features(*text)))


def _language_near(labelled: DataFrame, most_words: int) -> tuple[set[str], dict[str, float]]:
    """The most frequent words around findings, and how likely each letter follows another in them."""
    near = F.concat_ws(" ", "before", "after")
    counted = (labelled.select(F.explode(F.regexp_extract_all(F.lower(near), F.lit(r"\p{L}{2,}"), F.lit(0))).alias("word"))
               .groupBy("word").count().orderBy(F.desc("count"), "word").limit(most_words).collect())
    pairs: Counter = Counter()
    first: Counter = Counter()
    for word, count in counted:
        for a, b in zip(word, word[1:]):
            pairs[a + b] += count
            first[a] += count
    return {w for w, n in counted if n > 1 and len(w) > 2}, {p: math.log(n / first[p[0]]) for p, n in pairs.items()}


def filter_findings(findings: DataFrame, labelled: DataFrame, max_labelled: int = 20_000, most_words: int = 20_000,
                    trees: int = 40) -> DataFrame:
    """``findings`` without their text, with ``value_sha256``, ``end``, ``probability`` and ``is_secret``.

    ``labelled`` has the columns ``value``, ``path``, ``before``, ``after`` and
    a boolean ``is_secret``; rows where that is NULL are left out.  Beyond
    ``max_labelled`` rows a sample of about that many trains the forest.  If all
    labels agree, or there are none, nothing is dropped as false: the probability
    is the share of secrets among the labels, or 1.  Equal findings get equal results.
    """
    labelled = labelled.where("is_secret is not null")
    total, secrets = labelled.agg(F.count("*"), F.coalesce(F.sum(F.col("is_secret").cast("int")), F.lit(0))).first()
    out = findings.select("*", F.sha2("value", 256).alias("value_sha256"),
                          (F.col("start") + F.length("value")).alias("end"))
    if secrets in (0, total):
        judged = out.withColumn("probability", F.lit(secrets / total if total else 1.0))
    else:
        every = max(1, total // max_labelled)
        sample = labelled.where(F.pmod(F.xxhash64("value", "before"), F.lit(every)) == 0)
        words, pairs = _language_near(sample, most_words)
        forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=8, seed=5)
        model = forest.fit(_with_features(sample, words, pairs).select(
            "features", F.col("is_secret").cast("double").alias("label")))
        judged = model.transform(_with_features(out, words, pairs)).withColumn(
            "probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "path", "start", "end", "value_sha256", "probability",
                         (F.col("probability") >= 0.5).alias("is_secret"))
