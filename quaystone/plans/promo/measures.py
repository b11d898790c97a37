"""Send and use measures grouped by any key: the promo funnel.

Both sides become rows of one shape, ``(keys..., n_send, promo_amount,
n_use, pay_amount, n_valid)``, are stacked and grouped once.  Compared with
two aggregates and a full outer join this is a single shuffle, NULL keys
group together without null-safe join conditions, and all sums combine
map-side before the shuffle, which keeps hot keys cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("send_count", "promo_amount", "promo_amount_n", "use_count", "pay_amount", "valid_use_count")


def _send_rows(sends: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    return sends.select(
        *keys,
        F.lit(1).alias("_send"),
        F.col("actual_promo_amount").cast("long").alias("_promo"),
        F.lit(0).alias("_use"),
        F.lit(None).cast("decimal(10,2)").alias("_pay"),
        F.lit(0).alias("_valid"),
    )


def _use_rows(uses: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    valid = F.when(F.col("is_valid_use"), 1).otherwise(0) if "is_valid_use" in uses.columns else F.lit(0)
    return uses.select(
        *keys,
        F.lit(0).alias("_send"),
        F.lit(None).cast("long").alias("_promo"),
        F.lit(1).alias("_use"),
        F.col("pay_amount").cast("decimal(10,2)").alias("_pay"),
        valid.alias("_valid"),
    )


def funnel(sends: DataFrame | None, uses: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Per key: sends, their promo amount (sum and non-NULL count), uses, paid amount and valid uses.

    Valid uses are counted from ``is_valid_use`` when ``uses`` carries it.

    ``sends`` and ``uses`` must already carry the key columns; either may be
    ``None``.  Sums are NULL when nothing was summed.
    """
    parts = []
    if sends is not None:
        parts.append(_send_rows(sends, keys))
    if uses is not None:
        parts.append(_use_rows(uses, keys))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(*keys).agg(
        F.sum("_send").cast("long").alias("send_count"),
        F.sum("_promo").alias("promo_amount"),
        F.count("_promo").alias("promo_amount_n"),
        F.sum("_use").cast("long").alias("use_count"),
        F.sum("_pay").cast("decimal(20,2)").alias("pay_amount"),
        F.sum("_valid").cast("long").alias("valid_use_count"),
    )


def zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def zero_amount(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("decimal(20,2)"))


def mean_promo() -> Column:
    return F.try_divide(F.col("promo_amount").cast("double"), F.col("promo_amount_n").cast("double"))


def tier_funnel(sends: DataFrame, uses: DataFrame, tiers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The funnel per key and consumer tier; a use takes its send's tier, uses of unknown sends drop out.

    Uses that have a ``consumer_id`` have met their sends: they keep their own keys, and those of unknown sends stay,
    without a tier.

    Measures are first reduced per (key, consumer) and only then joined to the
    one-row-per-consumer tiers, so a consumer holding a large share of sends
    brings one row per key to that join instead of all its sends.
    """
    keys = list(keys)
    send_cols = sorted({"send_id", "consumer_id", *keys})
    u = uses if "consumer_id" in uses.columns else uses.join(sends.select(*send_cols), "send_id", "inner")
    per_consumer = funnel(sends.select(*keys, "consumer_id", "actual_promo_amount"),
                          u.select(*keys, "consumer_id", "pay_amount",
                                   *(["is_valid_use"] if "is_valid_use" in u.columns else [])),
                          [*keys, "consumer_id"])
    tiered = per_consumer.join(tiers.select("consumer_id", "user_level"), "consumer_id", "left")
    return tiered.groupBy(*keys, "user_level").agg(
        F.sum("send_count").cast("long").alias("send_count"),
        F.sum("promo_amount").alias("promo_amount"),
        F.sum("promo_amount_n").cast("long").alias("promo_amount_n"),
        F.sum("use_count").cast("long").alias("use_count"),
        F.sum("pay_amount").cast("decimal(20,2)").alias("pay_amount"),
        F.sum("valid_use_count").cast("long").alias("valid_use_count"),
    )
