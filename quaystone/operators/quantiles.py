"""Exact percentiles without collecting the values in one place.

Spark's exact ``percentile`` merges one count per distinct value into a
single aggregation buffer.  Here the distinct-value histogram of each group
is split into buckets at approximate bucket bounds; each bucket computes its
running counts in its own window task, and the buckets' offsets come from a
table with one row per group and bucket (at most ``buckets`` per group,
fixed by the caller).  The values at the two ranks around each percentile
position are then picked out and interpolated linearly, as ``percentile``
does.  Several measures are handled in one pass as groups of one long table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 200


def exact_percentiles_by_group(long: DataFrame, fractions: Sequence[float], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group ``g`` of ``long`` (columns ``g``, ``v``): ``edges``, the exact percentiles of ``v``.

    NULL values are ignored; the result equals ``percentile(v, fractions)``
    per group.
    """
    values = long.select("g", F.col("v").cast("double").alias("v")).where(F.col("v").isNotNull())
    hist = values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    cuts = [i / buckets for i in range(1, buckets)]
    # One row of bucket bounds per group: the broadcast is bounded by groups x buckets.
    bounds = hist.groupBy("g").agg(F.percentile_approx("v", cuts, buckets * 10).alias("_b"),
                                   F.sum("c").alias("n"))
    bucketed = hist.join(F.broadcast(bounds), "g").select(
        "g", "v", "c", "n", F.size(F.filter("_b", lambda b: b < F.col("v"))).alias("bucket"))
    per_bucket = bucketed.groupBy("g", "bucket").agg(F.sum("c").alias("bc"))
    offsets = per_bucket.select(
        "g", "bucket", (F.sum("bc").over(Window.partitionBy("g").orderBy("bucket")) - F.col("bc")).alias("offset"))
    running = F.sum("c").over(Window.partitionBy("g", "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = bucketed.join(F.broadcast(offsets), ["g", "bucket"]).select(
        "g", "v", "n", (F.col("offset") + running - F.col("c")).alias("first"), (F.col("offset") + running - 1).alias("last"))
    aggs = []
    for i, p in enumerate(fractions):
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((F.col("first") <= lo) & (lo <= F.col("last")), F.col("v"))).alias(f"lo{i}"))
        aggs.append(F.max(F.when((F.col("first") <= hi) & (hi <= F.col("last")), F.col("v"))).alias(f"hi{i}"))
        aggs.append(F.max(pos).alias(f"p{i}"))
    found = ranked.groupBy("g").agg(*aggs)
    edges = []
    for i, _ in enumerate(fractions):
        lo_v, hi_v, pos = F.col(f"lo{i}"), F.col(f"hi{i}"), F.col(f"p{i}")
        edges.append(lo_v + (pos - F.floor(pos)) * (hi_v - lo_v))
    return found.select("g", F.array(*edges).alias("edges"))


def exact_percentiles(df: DataFrame, column: str, fractions: Sequence[float], alias: str,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row with ``alias``: the exact, linearly interpolated percentiles of one column."""
    long = df.select(F.lit(column).alias("g"), F.col(column).alias("v"))
    by_group = exact_percentiles_by_group(long, fractions, buckets)
    return by_group.agg(F.max("edges").alias(alias))


def approximate_percentiles(df: DataFrame, columns: Sequence[str], fractions: Sequence[float],
                            sketch_size: int = 8000) -> DataFrame:
    """One row with an array of interpolated percentiles per column, from quantile sketches of fixed size.

    The sketches merge on the way to the result, so memory does not grow with the rows.  With the default size a
    value's rank is off by less than 0.1 % of the rows; up to that many rows the result is exact.  As in the exact
    version, a percentile between two values is interpolated.  NULL values are ignored; a column without values gives NULL.
    """
    sketches = df.agg(*[F.kll_sketch_agg_double(F.col(c).cast("double"), sketch_size).alias(c) for c in columns],
                      *[F.count(c).alias(f"_n_{c}") for c in columns])
    found = sketches.first()  # one row of fixed size; a quantile's rank has to be a constant

    def edge(column: str, fraction: float) -> F.Column:
        n = found[f"_n_{column}"]
        place = fraction * (n - 1)
        low, high = (F.kll_sketch_get_quantile_double(column, F.lit((whole + 0.5) / n))
                     for whole in (math.floor(place), math.ceil(place)))
        return low + F.lit(place % 1) * (high - low)

    return df.sparkSession.createDataFrame([found], sketches.schema).select(*[
        (F.array(*[edge(c, f) for f in fractions]) if found[f"_n_{c}"] else F.lit(None).cast("array<double>")).alias(c)
        for c in columns])
