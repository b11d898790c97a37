"""Importance resampling: keep the texts that look most like a target set.

Two generative models count hashed words and word pairs, one over the target
texts and one over all texts.  A text's weight follows the log ratio of their
likelihoods, without differences that chance explains and scaled for length (see
``ngram_log_ratios`` and ``importance_weights``).  Adding Gumbel noise to the weights
and taking the largest ``k`` samples without replacement in proportion to their exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.words import LOWER_ASCII, text_block, text_pieces, window_hashes, word_bounds, word_hashes
from quaystone.sources.tables import read_table

BUCKET_BITS = 17
BUCKETS = 2 ** BUCKET_BITS

# Letters, digits and non-ASCII characters; "idiot." and "idiot" are one word, a run of symbols is another.
_LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_SPACE = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words, symbol runs and pairs of words, and the text's index for each."""
    block, offsets = text_block(texts)
    block = LOWER_ASCII[block]
    parts, owners = [], []
    for half, table in ((0, _LETTERS), (0, ~_LETTERS & ~_SPACE)):
        starts, ends, first = word_bounds(block, offsets, table)
        hashes = word_hashes(block, starts, ends)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        parts.append(hashes >> np.uint64(65 - BUCKET_BITS))
        owners.append(owner)
        if table is _LETTERS:
            pairs, at = window_hashes(hashes, first, 2)
            parts.append(pairs >> np.uint64(65 - BUCKET_BITS) | np.uint64(BUCKETS // 2))
            owners.append(owner[at])
    return np.concatenate(parts).astype(np.int64), np.concatenate(owners)


def ngram_log_ratios(documents: DataFrame, deviations: float = 3.0) -> tuple[np.ndarray, float]:
    """For each bucket, log(target share / share in all texts), and its mean over the target texts.

    ``documents`` has ``text`` and a boolean ``is_target``; every row is counted.
    A bucket says nothing (0) while the target's count lies within ``deviations`` standard
    deviations of the count expected of it, so chance differences of rare words don't add up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for piece in text_pieces(batches, "text"):
            buckets, owner = _features(piece.column("text"))
            target = piece.column("is_target").to_numpy(zero_copy_only=False)
            total[0] += np.bincount(buckets, minlength=BUCKETS)
            total[1] += np.bincount(buckets[target[owner]], minlength=BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, total[0, used], total[1, used])],
                                         ["bucket", "n_all", "n_target"])

    rows = (documents.select("text", "is_target").mapInArrow(count, "bucket long, n_all long, n_target long")
            .groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target")).toPandas())
    counts = np.zeros((2, BUCKETS))
    counts[:, rows["bucket"].to_numpy(np.int64)] = rows[["n_all", "n_target"]].to_numpy(float).T
    if not counts[1].sum():
        return np.zeros(BUCKETS), 0.0
    expected = counts[0] * counts[1].sum() / counts[0].sum()
    ratios = np.log((counts[1] + 1) / (expected + 1))
    ratios[np.abs(counts[1] - expected) < deviations * np.sqrt(expected + 1)] = 0.0
    return ratios, float(ratios @ counts[1] / counts[1].sum())


def importance_weights(documents: DataFrame, ratios: np.ndarray, mean: float) -> DataFrame:
    """``doc_id`` and ``log_weight``: the text's log likelihood ratio less what a target text of its length has.

    Dividing by the fourth root of the length keeps long texts, whose sums vary most, from filling both ends.
    """
    table = documents.sparkSession.sparkContext.broadcast((ratios - mean).astype(np.float32))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, "text"):
            buckets, owner = _features(piece.column("text"))
            weights = np.bincount(owner, table.value[buckets], minlength=piece.num_rows)
            counts = np.maximum(np.bincount(owner, minlength=piece.num_rows), 1)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(weights / counts ** 0.25)], ["doc_id", "log_weight"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, log_weight double")


def gumbel_noise(seed: int, *keys: str) -> Column:
    """Noise from the Gumbel distribution that depends only on ``keys`` and ``seed``."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(2 ** 52)) + F.lit(0.5)) / F.lit(float(2 ** 52))
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 2000) -> float:
    """The exact ``k``-th largest value, found by counting in ever narrower ranges; no row reaches the driver."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / bins
        inside = rows.where(F.col(column).between(low, high))
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        found = (inside.groupBy(slot.alias("slot"))
                 .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                 .orderBy(F.desc("slot")).collect())
        for part in found:
            if above + part["n"] >= k:
                if (part["low"], part["high"]) == (low, high):
                    return low
                low, high = part["low"], part["high"]
                break
            above += part["n"]
    return low


def resample(documents: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """``doc_id``, ``log_weight``, ``sample_key`` and ``kept`` for every row; ``kept`` marks the sampled ``share``.

    ``documents`` has ``doc_id``, ``text`` and a boolean ``is_target`` (NULL:
    false).  NULL and empty texts weigh as much as an average target text.
    Equal texts have equal weights but, with different ids, their own noise;
    repeated rows are kept or left together, so ties can exceed the share.
    Without target texts all weights are equal and the sample is uniform.
    """
    documents = documents.select("doc_id", "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    ratios, mean = ngram_log_ratios(documents)
    keyed = importance_weights(documents, ratios, mean).withColumn(
        "sample_key", F.col("log_weight") + gumbel_noise(seed, "doc_id")).checkpoint()
    k = round(share * keyed.count())
    least = kth_largest(keyed, "sample_key", k) if k else float("inf")
    return keyed.withColumn("kept", F.col("sample_key") >= least)


def mark_targets(documents: DataFrame, labels: DataFrame, most_targets: int = 200_000) -> DataFrame:
    """``doc_id``, ``text`` and ``is_target`` of every document: labelled good and not toxic.

    A document with several labels is a target if all say so.  The target model is fitted on at most ``most_targets``
    documents, chosen by a hash of their ids, so the list of them can go to every task and no text has to move.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    targets = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(good).alias("is_target")).where("is_target")
    some = targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_targets)
    return documents.select("doc_id", "text").join(F.broadcast(some), "doc_id", "left")


def run_importance_resampling(spark: SparkSession, base: str) -> DataFrame:
    """Resamples ``documents`` towards those labelled good and not toxic; keeps the share of labels that say so."""
    labels = read_table(spark, base, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("double"))).first()[0]
    return resample(mark_targets(read_table(spark, base, "documents"), labels), 1.0 if share is None else share)
