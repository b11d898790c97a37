"""Daily append of what users do besides ordering: so far, the coupons that their order lines use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.operators.append_once import append_once
from quaystone.plans.shop import FEED, read_snapshot
from quaystone.sources import storage
from quaystone.sources.tables import table_path


def landed_coupon_uses(coupons: DataFrame, lines: DataFrame) -> DataFrame:
    """Coupon uses with their order line, by the day the line landed.

    All columns come from the use and its line, which never change once landed; a use whose line has not landed waits.
    """
    line = lines.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", F.substring("create_time", 1, 10).alias("date_id"),
        F.col("create_time").alias("used_time"), F.coalesce("split_coupon_amount", F.lit(0)).cast("decimal(16,2)").alias("coupon_amount"), "dt")
    return coupons.join(line, "order_detail_id").select("id", "coupon_id", *line.columns)


def run_commerce_interaction_daily_load(spark: SparkSession, base: str) -> DataFrame:
    """Appends the coupon uses that are new since the last run and returns all that are stored."""
    out = storage.source_scoped_path(spark, table_path(base, FEED), "commerce", "coupon_uses")
    return append_once(landed_coupon_uses(*(read_snapshot(spark, base, t) for t in ("order_detail_coupon", "order_detail"))), out)
