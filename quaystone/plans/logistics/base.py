"""Logistics inputs, dimensions and the lookups shared by the facts and summaries.

A waybill is a shipping order with one or more cargo lines; both arrive as
change logs.  Regions form a three-level tree (province, city, district) and
organisations are hubs (level 1, region is a city) and stations (level 2,
region is a district).  Dimensions are small and fixed in size, so Spark's
size estimate broadcasts them into the joins with the facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.operators.changes import DELETE_OP, latest_changes
from quaystone.sources.tables import read_table

STATION_LEVEL = 2
HUB_LEVEL = 1

# Waybill status codes.
PLACED = "60010"
PAID = "60020"
PICKED_UP = "60030"
DISPATCHED = "60040"
TRANSFER_FINISHED = "60050"
DELIVERED = "60060"
SIGNED = "60070"
CANCELLED = "60999"

WAYBILL_COLUMNS = [
    "id", "order_no", "status", "collect_type", "user_id", "receiver_complex_id", "receiver_province_id",
    "receiver_city_id", "receiver_district_id", "receiver_address", "receiver_name", "sender_complex_id",
    "sender_province_id", "sender_city_id", "sender_district_id", "sender_name", "payment_type", "cargo_num",
    "amount", "estimate_arrive_time", "distance", "create_time", "update_time", "is_deleted",
]
CARGO_COLUMNS = ["id", "order_id", "cargo_type", "volume_length", "volume_width", "volume_height", "weight"]


@dataclass(frozen=True)
class LogisticsTables:
    waybill_changes: DataFrame
    cargo_changes: DataFrame
    organ: DataFrame
    region_info: DataFrame


def read_logistics(spark: SparkSession, base: str) -> LogisticsTables:
    return LogisticsTables(
        waybill_changes=read_table(spark, base, "waybill_changes"),
        cargo_changes=read_table(spark, base, "cargo_changes"),
        organ=read_table(spark, base, "organ"),
        region_info=read_table(spark, base, "region_info"),
    )


def _newest_snapshot(df: DataFrame) -> DataFrame:
    """Rows of the greatest ``dt``; the one-row maximum is broadcast into the filter join."""
    newest = df.agg(F.max("dt").alias("dt"))
    return df.join(F.broadcast(newest), "dt", "inner")


def logistics_dim_region(region_info: DataFrame) -> DataFrame:
    """Live regions of the newest snapshot."""
    return _newest_snapshot(region_info).where(F.col("is_deleted") == 0).select(
        "id", "parent_id", "name", "dict_code", "short_name")


def logistics_dim_organ(organ: DataFrame, region_info: DataFrame) -> DataFrame:
    """Live hubs and stations of the newest snapshot with region and parent names."""
    live = _newest_snapshot(organ).where(F.col("is_deleted") == "0").dropDuplicates(["id"])
    regions = logistics_dim_region(region_info).select(
        F.col("id").alias("region_id"), F.col("name").alias("region_name"), F.col("dict_code").alias("region_code"))
    parents = live.select(F.col("id").alias("org_parent_id"), F.col("org_name").alias("org_parent_name"))
    return (live.select("id", "org_name", "org_level", "region_id", "org_parent_id")
            .join(regions, "region_id", "left")
            .join(parents, "org_parent_id", "left")
            .select("id", "org_name", "org_level", "region_id", "region_name", "region_code",
                    "org_parent_id", "org_parent_name"))


def district_lookup(organ: DataFrame, region_info: DataFrame) -> DataFrame:
    """Per district id: its station (lowest id if several), city and province, with names.

    Parents come from the region list itself; names from the live region
    dimension (NULL when the region is not live).
    """
    dim_organ = logistics_dim_organ(organ, region_info)
    stations = dim_organ.where(F.col("org_level") == STATION_LEVEL).groupBy("region_id").agg(
        F.min(F.struct("id", "org_name")).alias("s"))
    names = logistics_dim_region(region_info).select("id", "name")
    tree = region_info.select("id", "parent_id").dropDuplicates(["id"])
    districts = region_info.where(F.col("dict_code") == "district").select(F.col("id").alias("district_id")).distinct()
    city = tree.select(F.col("id").alias("district_id"), F.col("parent_id").alias("city_id"))
    province = tree.select(F.col("id").alias("city_id"), F.col("parent_id").alias("province_id"))
    out = (districts.join(city, "district_id", "left").join(province, "city_id", "left")
           .join(stations.select(F.col("region_id").alias("district_id"), "s"), "district_id", "left")
           .join(names.select(F.col("id").alias("city_id"), F.col("name").alias("city_name")), "city_id", "left")
           .join(names.select(F.col("id").alias("province_id"), F.col("name").alias("province_name")),
                 "province_id", "left"))
    return out.select("district_id", F.col("s.id").alias("org_id"), F.col("s.org_name").alias("org_name"),
                      "city_id", "city_name", "province_id", "province_name")


def live_cargo(cargo_changes: DataFrame) -> DataFrame:
    """Newest image per cargo line; deleted lines drop out.  Volumes are named ``volume_*``."""
    newest = latest_changes(cargo_changes).where(
        (F.col("op") != DELETE_OP) & (F.coalesce(F.col("after.is_deleted"), F.lit("0")) != "1"))
    return newest.select(*[F.col(f"after.{c}").alias(c) for c in CARGO_COLUMNS])


def date_part(text_col: str) -> F.Column:
    """``yyyy-MM-dd`` of a wall-clock text time."""
    return F.substring(F.col(text_col), 1, 10)


def run_logistics_dim_region(spark: SparkSession, base: str) -> DataFrame:
    return logistics_dim_region(read_logistics(spark, base).region_info)


def run_logistics_dim_organ(spark: SparkSession, base: str) -> DataFrame:
    t = read_logistics(spark, base)
    return logistics_dim_organ(t.organ, t.region_info)
