"""How long deliveries take from province to province, and how many come late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions.columns import parse_wall_clock, round_rate_percent
from quaystone.operators.changes import status_transitions
from quaystone.operators.quantiles import exact_percentiles_by_group
from quaystone.plans.logistics.base import DELIVERED, logistics_dim_region, read_logistics
from quaystone.plans.logistics.summaries import AS_OF, REPORT_HORIZONS, horizon_rows

ROUTE = ["sender_province_id", "receiver_province_id"]


def logistics_route_timeliness(waybill_changes: DataFrame, regions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Deliveries per pair of provinces for 1, 7 and 30 days: late ones, and median and 90th-percentile hours.

    A waybill is delivered when it first reaches that status, with the fields it had then; deleting it later changes
    nothing.  Hours run from its creation.  A busy route's percentiles are found in parts, never in one task.
    """
    delivered = status_transitions(waybill_changes).where(F.col("value") == DELIVERED)
    reached, created, promised = (parse_wall_clock(F.col(f"after.{c}"))
                                  for c in ("update_time", "create_time", "estimate_arrive_time"))
    trips = delivered.select(
        *[F.col(f"after.{c}").alias(c) for c in ROUTE], reached.alias("reached"), (reached > promised).alias("late"),
        (F.timestamp_diff("SECOND", created, reached) / 3600).alias("hours"))
    recent = horizon_rows(trips, F.col("reached"), as_of, REPORT_HORIZONS).withColumn("g", F.struct("recent_days", *ROUTE))
    counts = recent.groupBy("g").agg(F.count("*").alias("deliver_count"), F.count_if("late").alias("late_count"))
    hours = exact_percentiles_by_group(recent.select("g", F.col("hours").alias("v")), [0.5, 0.9])

    def names(end: str) -> DataFrame:
        return regions.select(F.col("id").cast("string").alias(f"{end}_province_id"), F.col("name").alias(f"{end}_province_name"))

    found = counts.join(hours, "g", "left").select("g.*", "deliver_count", "late_count", "edges")
    return found.join(names("sender"), "sender_province_id", "left").join(
        names("receiver"), "receiver_province_id", "left").select(
        F.col("recent_days").cast("int").alias("recent_days"), "sender_province_id", "sender_province_name",
        "receiver_province_id", "receiver_province_name", "deliver_count", "late_count",
        round_rate_percent("late_count", "deliver_count").cast("decimal(5,2)").alias("late_rate"),
        F.col("edges")[0].alias("median_hours"), F.col("edges")[1].alias("p90_hours"))


def run_logistics_route_timeliness(spark: SparkSession, base: str) -> DataFrame:
    t = read_logistics(spark, base)
    return logistics_route_timeliness(t.waybill_changes, logistics_dim_region(t.region_info))
