"""Scan and trip facts and the address history, from their change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.operators.changes import latest_state, versioned_history
from quaystone.plans.logistics.base import date_part, logistics_dim_organ, logistics_dim_region
from quaystone.plans.shop import read_snapshot
from quaystone.sources.tables import read_table, read_tables

ARRIVED = "68003"

# For each scan, the columns of its time and of the employee who made it.
SCANS = {"inbound": ("inbound_time", "inbound_emp_id"), "sort": ("sort_time", "sorter_emp_id"),
         "outbound": ("outbound_time", "outbound_emp_id")}


def scan_fact(changes: DataFrame, scan: str) -> DataFrame:
    """One row per stop of a waybill where the scan was made; a repeated scan counts with its last time."""
    time, employee = SCANS[scan]
    return latest_state(changes, drop_soft_deleted=True).where(F.col(time).isNotNull()).select(
        "id", "order_id", "org_id", time, employee, date_part(time).alias("dt"))


def organisation_places(organ: DataFrame, region_info: DataFrame) -> DataFrame:
    """Live organisations with their city and province.  A station lies in a district and a hub in a city."""
    regions = logistics_dim_region(region_info)
    cities = regions.where("dict_code = 'city'").select(F.col("id").alias("city_id"), F.col("name").alias("city_name"),
                                                        F.col("parent_id").alias("province_id"))
    provinces = regions.where("dict_code = 'province'").select(F.col("id").alias("province_id"),
                                                               F.col("name").alias("province_name"))
    parents = region_info.select(F.col("id").alias("region_id"), "parent_id").distinct()
    located = logistics_dim_organ(organ, region_info).join(parents, "region_id", "left").select(
        F.col("id").alias("org_id"), "org_name",
        F.when(F.col("org_level") == 1, F.col("region_id")).otherwise(F.col("parent_id")).alias("city_id"))
    return located.join(cities, "city_id", "left").join(provinces, "province_id", "left").select(
        "org_id", "org_name", "city_id", "city_name", "province_id", "province_name")


def logistics_sort_1d(sorts: DataFrame, organ: DataFrame, region_info: DataFrame) -> DataFrame:
    """Sort scans per day and organisation with its city and province, counted before names are joined."""
    places = organisation_places(organ, region_info)
    return (sorts.groupBy("dt", "org_id").agg(F.count("*").alias("sort_count")).join(places, "org_id", "left")
            .select("dt", *places.columns, "sort_count"))


def logistics_fact_trip(tasks: DataFrame, shifts: DataFrame, lines: DataFrame) -> DataFrame:
    """Arrived trips with distance, waybills carried, duration in seconds and the end that the line's time estimates."""
    estimated = shifts.select(F.col("id").alias("shift_id"), "line_id").join(
        lines.select(F.col("id").alias("line_id"), "estimated_time"), "line_id").select("shift_id", "estimated_time")
    start, end = (F.col(c).try_cast("timestamp_ntz") for c in ("actual_start_time", "actual_end_time"))
    trips = latest_state(tasks, drop_soft_deleted=True).where(F.col("status") == ARRIVED)
    return trips.join(estimated, "shift_id", "left").select(
        "id", "shift_id", trips["line_id"], "start_org_id", "start_org_name", "end_org_id", "end_org_name", "order_num",
        "driver1_emp_id", "driver1_name", "driver2_emp_id", "driver2_name", "truck_id", "truck_no", "actual_start_time",
        "actual_end_time", "actual_distance", F.timestamp_diff("SECOND", start, end).alias("finish_dur_sec"),
        F.timestamp_add("MINUTE", F.col("estimated_time"), start).alias("estimate_end_time"),
        date_part("actual_end_time").alias("dt"))


def _run_scan(spark: SparkSession, base: str, scan: str) -> DataFrame:
    return scan_fact(read_table(spark, base, "bound_changes"), scan)


def run_logistics_fact_inbound(spark: SparkSession, base: str) -> DataFrame:
    return _run_scan(spark, base, "inbound")


def run_logistics_fact_sort(spark: SparkSession, base: str) -> DataFrame:
    return _run_scan(spark, base, "sort")


def run_logistics_fact_outbound(spark: SparkSession, base: str) -> DataFrame:
    return _run_scan(spark, base, "outbound")


def run_logistics_sort_1d(spark: SparkSession, base: str) -> DataFrame:
    return logistics_sort_1d(_run_scan(spark, base, "sort"), *read_tables(spark, base, "organ", "region_info"))


def run_logistics_fact_trip(spark: SparkSession, base: str) -> DataFrame:
    return logistics_fact_trip(read_table(spark, base, "task_changes"),
                               *(read_snapshot(spark, base, t) for t in ("shift_info", "line_info")))


def run_logistics_dim_address_history(spark: SparkSession, base: str) -> DataFrame:
    """One version of an address for each day on which it changed."""
    return versioned_history(read_table(spark, base, "address_changes"))
