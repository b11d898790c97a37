"""Quality rules: plain limits, then robust outlier removal per language and source.

Each text gets a vector of statistics (word length, symbols, capitals,
punctuation, repetition), transformed so that ordinary prose is roughly normal.
For every language and source the minimum-covariance-determinant estimate
describes the densest share of its vectors.  Texts whose Mahalanobis distance
from it is too large are rejected.

The estimate is found as in FAST-MCD: start from medians and median absolute
deviations, then repeatedly take the rows closest to the current centre and
compute their mean and covariance.  Each such step is one grouping over all
rows, so a source of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.words import mix, text_block, text_pieces, window_hashes, word_bounds, word_hashes
from quaystone.sources.tables import read_table

FEATURES = ("word_length", "symbols", "capitals", "marks", "repeats", "lone_marks")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Spread that every feature is granted, so a feature that is constant in a source cannot reject a text alone.
LEAST_SPREAD = {"word_length": 0.06, "symbols": 0.35, "capitals": 0.35, "marks": 0.35, "repeats": 0.5, "lone_marks": 0.35}


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = _flags(b"#*$%&|<>")
_CAPITAL = _flags(bytes(range(ord("A"), ord("Z") + 1)))
_MARK = _flags(b"!?;:\"'()[]{}/\\=_~^@+")
_FIRST_BYTE = np.array([b & 0xC0 != 0x80 for b in range(256)])
_TEXT = ~_flags(b" \t\n\x0b\x0c\r") & _FIRST_BYTE


def _per_text(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[borders])


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur more than once in their text, and which have occurred there before."""
    key = mix(hashes + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order[1:]] == key[order[:-1]]
    again, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order], before[order] = same[1:] | same[:-1], same[:-1]
    return again, before


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` and those that the features need, for each text."""
    block, offsets = text_block(texts)
    starts, ends, first = word_bounds(block, offsets)
    n_words = np.diff(first)
    words = word_hashes(block, starts, ends)
    windows, at = window_hashes(words, first, 3)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    again, _ = _repeated(windows, owner[at])
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[at[again] + k] = True

    breaks = np.append(np.flatnonzero(block == 0x0A), len(block))
    line = np.searchsorted(breaks, starts)
    filled = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (owner[1:] != owner[:-1]))[:len(starts)])
    of_text, line = owner[filled], line[filled]
    line_start = np.maximum(np.where(line > 0, breaks[line - 1] + 1, 0), offsets[of_text])
    line_end = np.minimum(breaks[line], offsets[of_text + 1])
    _, before = _repeated(word_hashes(block, line_start, line_end), of_text)
    single = (ends - starts == 1) & (_SYMBOL | _MARK)[block[starts]] if len(starts) else np.empty(0, bool)
    return {
        "n_words": n_words, "word_chars": _per_text(_TEXT[block], offsets), "n_symbols": _per_text(_SYMBOL[block], offsets),
        "n_dup_lines": np.bincount(of_text[before], minlength=len(n_words)),
        "n_repeat_words": _per_text(covered, first), "capitals": _per_text(_CAPITAL[block], offsets),
        "marks": _per_text(_MARK[block], offsets), "lone_marks": _per_text(single, first),
    }


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the counts of ``COUNTS`` and the transformed ``FEATURES`` of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, "text"):
            c = text_counts(piece.column("text"))
            words = np.maximum(c["n_words"], 1)
            features = [np.log(np.maximum(c["word_chars"], 1) / words)] + [
                np.log1p(100 * c[k] / words) for k in ("n_symbols", "capitals", "marks", "n_repeat_words", "lone_marks")]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("lang"), piece.column("source"),
                 *[pa.array(c[k], pa.int64()) for k in COUNTS], *map(pa.array, features)],
                ["doc_id", "lang", "source", *COUNTS, *FEATURES])

    columns = [F.col(c).cast(t).alias(c) for c, t in (("doc_id", "long"), ("text", "string"), ("lang", "string"),
                                                      ("source", "string"))]
    return documents.select(columns).mapInArrow(
        measure, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS) + ", "
        + ", ".join(f"{f} double" for f in FEATURES))


def _with_group(rows: DataFrame, least_rows: int) -> DataFrame:
    """Adds ``population``: language and source, or what small sources of a language, or small languages, share."""
    sizes = rows.groupBy("lang", "source").count()
    by_lang = Window.partitionBy("lang")
    sizes = sizes.withColumn("rest", F.sum(F.when(F.col("count") < least_rows, F.col("count"))).over(by_lang))
    name = (F.when(F.col("count") >= least_rows, F.to_json(F.array("lang", "source")))
            .when(F.col("rest") >= least_rows, F.to_json(F.array("lang"))).otherwise(F.lit("[]")))
    named = sizes.select(F.col("lang").alias("l"), F.col("source").alias("s"), name.alias("population"))
    return rows.join(named, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left").drop("l", "s")


def _distance(centre: str = "centre", inverse: str = "inverse") -> Column:
    """Squared Mahalanobis distance from a centre and an inverse covariance matrix held as flat arrays."""
    p = len(FEATURES)
    away = [F.col(f) - F.col(centre)[i] for i, f in enumerate(FEATURES)]
    terms = [away[i] * away[j] * F.col(inverse)[i * p + j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)]
    return reduce(lambda a, b: a + b, terms)


def _inverted(moments: DataFrame) -> DataFrame:
    """Adds the inverse of each population's covariance, each feature having at least its granted spread."""
    floor = np.array([LEAST_SPREAD[f] ** 2 for f in FEATURES])

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = len(FEATURES)
        for batch in batches:
            matrices = [np.linalg.inv(np.array(c).reshape(p, p) * s + np.diag(floor)).ravel()
                        for c, s in zip(batch["covariance"], batch["scale"])]
            yield pd.DataFrame({"population": batch["population"], "centre": batch["centre"], "inverse": matrices})

    return moments.mapInPandas(invert, "population string, centre array<double>, inverse array<double>")


def robust_estimates(rows: DataFrame, least_rows: int, share: float = 0.75, steps: int = 3) -> DataFrame:
    """``population``, ``centre`` and ``inverse`` covariance of the densest ``share`` of each population's rows."""
    p = len(FEATURES)
    medians = rows.groupBy("population").agg(
        F.count("*").alias("n"), *[F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f) for f in FEATURES]
    ).where(F.col("n") >= least_rows)
    spread = [F.pow((F.col(f)[2] - F.col(f)[0]) / 1.349, 2) for f in FEATURES]
    zero = F.lit(0.0)
    estimate = _inverted(medians.select(
        "population", F.array(*[F.col(f)[1] for f in FEATURES]).alias("centre"), F.lit(1.0).alias("scale"),
        F.array(*[spread[i] if i == j else zero for i in range(p) for j in range(p)]).alias("covariance")))
    for _ in range(steps):
        measured = rows.join(estimate, "population").withColumn("distance", _distance()).select(
            "population", "distance", *FEATURES)
        limits = measured.groupBy("population").agg(F.percentile_approx("distance", [0.5, share], 1000).alias("limit"))
        near = measured.join(limits, "population").where(F.col("distance") <= F.col("limit")[1])
        moments = near.groupBy("population").agg(
            F.array(*[F.avg(f) for f in FEATURES]).alias("centre"),
            F.array(*[F.covar_pop(FEATURES[min(i, j)], FEATURES[max(i, j)]) for i in range(p) for j in range(p)]
                    ).alias("covariance"))
        # A share of the rows spreads less than all of them; this undoes it for normal data.
        estimate = _inverted(moments.withColumn("scale", F.lit(1 / share ** 1.5))).checkpoint()
    return estimate


def quality_verdicts(documents: DataFrame, cutoff: float = 100.0, least_rows: int = 200) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and ``distance`` for every row of ``documents``.

    ``base_failed`` marks texts of fewer than 50 words and texts with more than
    half of their words in repeated three-word windows; they take no part in the
    estimates.  Others are kept up to a squared distance of ``cutoff``.  Sources
    with fewer than ``least_rows`` such texts are judged together with the other
    small sources of their language, small languages together, and if those are
    still too few their texts are kept.  NULL and empty texts have no words and
    fail.  NULL languages and sources are populations like others; repeated rows
    count as often as they occur; extra columns are ignored.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = text_statistics(documents).withColumn("base_failed", failed).checkpoint()
    passed = _with_group(rows.where("not base_failed"), least_rows).checkpoint()
    estimate = robust_estimates(passed.select("population", *FEATURES), least_rows)
    judged = passed.join(estimate, "population", "left").withColumn("distance", _distance())
    kept = F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    out = ["doc_id", *COUNTS, "base_failed"]
    return judged.select(*out, kept.alias("kept"), "distance").union(
        rows.where("base_failed").select(*out, F.lit(False), F.lit(None).cast("double")))


def run_quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdicts for the table ``documents``."""
    return quality_verdicts(read_table(spark, base, "documents"))
