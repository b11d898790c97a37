"""Truck and shift dimensions, trip summaries, and the transport and express reports.

Facts are reduced to daily or per-shift sums before names are joined, and the
reports add up those sums.  A trip counts on the date it arrived and for the
organisation it left from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.operators.changes import unbroken_runs
from quaystone.plans.logistics import summaries
from quaystone.plans.logistics.summaries import (AS_OF, ND_HORIZONS, REPORT_HORIZONS, all_horizons, horizon_rows,
                                                 sum_horizons)
from quaystone.plans.logistics.transport import organisation_places, run_logistics_fact_trip, run_logistics_sort_1d
from quaystone.plans.shop import read_snapshot
from quaystone.sources import storage
from quaystone.sources.tables import read_tables, table_path

AMOUNT = "decimal(16,2)"
TRIP_MEASURES = {"trip_count": "long", "trip_distance": AMOUNT, "trip_duration_sec": "long"}
ORDER_MEASURES = {"order_count": "long", "order_amount": AMOUNT}
EXPRESS_MEASURES = {"receive_count": "long", "receive_amount": AMOUNT, "deliver_count": "long", "sort_count": "long"}


def logistics_dim_truck(trucks: DataFrame, teams: DataFrame, models: DataFrame, dictionary: DataFrame,
                        places: DataFrame) -> DataFrame:
    """Live trucks with fleet, organisation, model, and the names of the model's type and brand."""
    team = teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"), "org_id")
    model = models.select(F.col("id").alias("truck_model_id"), "model_name", "model_type", "brand", "load_weight")

    def names(code: str) -> DataFrame:
        return dictionary.select(F.col("dic_code").alias(code), F.col("dic_name").alias(f"{code}_name"))

    return (trucks.where("is_deleted = '0'").join(team, "team_id", "left").join(model, "truck_model_id", "left")
            .join(names("model_type"), "model_type", "left").join(names("brand"), "brand", "left")
            .join(places.select("org_id", "org_name"), "org_id", "left")
            .select("id", "truck_no", "team_id", "team_name", "org_id", "org_name", "truck_model_id", "model_name",
                    "model_type", "model_type_name", "brand", "brand_name", "load_weight", "license_expire_date"))


def logistics_dim_driver(trips: DataFrame, truck_dimension: DataFrame) -> DataFrame:
    """Which truck each driver drove from when to when, with the truck's fleet and organisation.

    A period lasts while a driver keeps to one truck, as first or second driver, and ends where the next one starts;
    the newest is open.  Trips without a driver or a start say nothing about one.
    """
    seats = F.explode(F.array(*[F.struct(F.col(f"driver{n}_emp_id").alias("driver_id"), F.col(f"driver{n}_name").alias("name"))
                                for n in (1, 2)]))
    driven = trips.select(seats.alias("driver"), "id", "truck_id", "actual_start_time").select(
        "driver.*", "id", "truck_id", "actual_start_time").where("driver_id is not null and actual_start_time is not null")
    periods = unbroken_runs(driven, "driver_id", ["actual_start_time", "id"], ["truck_id"]).groupBy(
        "driver_id", "run", "truck_id").agg(
        F.max_by("name", F.struct("actual_start_time", "id")).alias("driver_name"), F.count("*").alias("trip_count"),
        F.min("actual_start_time").alias("start_time"))
    following = F.lead("start_time").over(Window.partitionBy("driver_id").orderBy("run"))
    truck = truck_dimension.select(F.col("id").alias("truck_id"), "truck_no", "team_id", "team_name", "org_id", "org_name")
    return periods.withColumn("end_time", following).join(truck, "truck_id", "left").select(
        "driver_id", "driver_name", "truck_id", "truck_no", "team_id", "team_name", "org_id", "org_name", "start_time",
        "end_time", "trip_count")


def logistics_dim_shift(shifts: DataFrame, lines: DataFrame) -> DataFrame:
    """Live shifts with their line, its endpoints, distance and estimated minutes, and the planned drivers and truck."""
    line = lines.select(F.col("id").alias("line_id"), F.col("name").alias("line_name"), "line_no", "start_org_id",
                        "start_org_name", "end_org_id", "end_org_name", "distance", "estimated_time")
    return shifts.where("is_deleted = '0'").join(line, "line_id", "left").select(
        "id", *line.columns, "start_time", "driver1_emp_id", "driver2_emp_id", "truck_id", "pair_shift_id")


def _with_truck_type(trips: DataFrame, trucks: DataFrame, models: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Trips with the type of the truck that drove; deleted trucks count too, since their trips took place."""
    types = (trucks.select(F.col("id").alias("truck_id"), F.col("truck_model_id").alias("_model"))
             .join(models.select(F.col("id").alias("_model"), F.col("model_type").alias("truck_type")), "_model", "left")
             .join(dictionary.select(F.col("dic_code").alias("truck_type"), F.col("dic_name").alias("truck_type_name")),
                   "truck_type", "left").drop("_model"))
    return trips.join(types, "truck_id", "left")


def _trip_sums() -> list[F.Column]:
    return [F.count("*").alias("trip_count"),
            F.coalesce(F.sum("actual_distance"), F.lit(0)).cast(AMOUNT).alias("trip_distance"),
            F.coalesce(F.sum("finish_dur_sec"), F.lit(0)).cast("long").alias("trip_duration_sec")]


def _means() -> list[F.Column]:
    """Mean distance and duration per trip; NULL without trips."""
    return [F.try_divide(F.col(total), F.col("trip_count")).cast(AMOUNT).alias(mean) for total, mean in (
        ("trip_distance", "mean_distance"), ("trip_duration_sec", "mean_duration_sec"))]


def logistics_trip_1d(typed_trips: DataFrame, places: DataFrame) -> DataFrame:
    """Trips, distance and duration per day, organisation and truck type."""
    daily = typed_trips.groupBy("dt", F.col("start_org_id").alias("org_id"), "truck_type", "truck_type_name").agg(
        *_trip_sums())
    return daily.join(places, "org_id", "left").select(
        "dt", *places.columns, "truck_type", "truck_type_name", *TRIP_MEASURES)


def logistics_shift_nd(typed_trips: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Trips, waybills carried and late trips per shift, line, drivers and truck type over the last 7 and 30 days.

    A trip is late when it ended after the end its line estimates; without an estimate it isn't.
    """
    late = F.col("actual_end_time").try_cast("timestamp_ntz") > F.col("estimate_end_time")
    keys = ["shift_id", "line_id", "driver1_emp_id", "driver2_emp_id", "truck_type", "truck_type_name"]
    return horizon_rows(typed_trips, F.col("dt"), as_of, ND_HORIZONS).groupBy(*keys, "recent_days").agg(
        F.max("driver1_name").alias("driver1_name"), F.max("driver2_name").alias("driver2_name"), *_trip_sums(),
        F.coalesce(F.sum("order_num"), F.lit(0)).alias("order_count"), F.count_if(late).alias("late_count"))


def _report(rows: DataFrame, as_of: dt.date) -> DataFrame:
    return rows.select(F.lit(as_of.isoformat()).alias("dt"), "recent_days",
                       *[c for c in rows.columns if c not in ("dt", "recent_days")])


def logistics_trip_stats(trip_1d: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """All trips of the last 1, 7 and 30 days."""
    sums = sum_horizons(trip_1d, [], list(TRIP_MEASURES), as_of, REPORT_HORIZONS)
    return _report(all_horizons(sums, list(TRIP_MEASURES), REPORT_HORIZONS), as_of)


def logistics_truck_stats(trip_1d: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Trips and means per truck type over the last 1, 7 and 30 days."""
    sums = sum_horizons(trip_1d, ["truck_type", "truck_type_name"], list(TRIP_MEASURES), as_of, REPORT_HORIZONS)
    return _report(sums.select("*", *_means()), as_of)


def _stack(group: Sequence[str], measures: dict[str, str], *parts: DataFrame) -> DataFrame:
    """Daily rows of several summaries under one another; a measure that a summary lacks is 0 there."""
    return reduce(DataFrame.unionByName, [p.select("dt", *group, *[
        (F.col(m) if m in p.columns else F.lit(0)).cast(kind).alias(m) for m, kind in measures.items()]) for p in parts])


def place_stats(order_1d: DataFrame, trip_1d: DataFrame, place: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Placed waybills and departed trips per ``place`` (``org`` or ``city``) over the last 1, 7 and 30 days."""
    group, measures = [f"{place}_id", f"{place}_name"], ORDER_MEASURES | TRIP_MEASURES
    sums = sum_horizons(_stack(group, measures, order_1d, trip_1d), group, list(measures), as_of, REPORT_HORIZONS)
    return _report(sums.select("*", *_means()), as_of)


def _shift_sums(shift_nd: DataFrame, keys: Sequence[str], *more: F.Column) -> DataFrame:
    sums = [F.sum(m).cast(kind).alias(m) for m, kind in TRIP_MEASURES.items()]
    return shift_nd.groupBy("recent_days", *keys).agg(*more, *sums)


def logistics_shift_stats(shift_nd: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Trips and waybills carried per shift over the last 7 and 30 days."""
    return _report(_shift_sums(shift_nd, ["shift_id"], F.sum("order_count").alias("order_count")), as_of)


def logistics_line_stats(shift_nd: DataFrame, lines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Trips and waybills carried per line over the last 7 and 30 days."""
    names = lines.select(F.col("id").alias("line_id"), F.col("name").alias("line_name"))
    sums = _shift_sums(shift_nd, ["line_id"], F.sum("order_count").alias("order_count"))
    return _report(sums.join(names, "line_id", "left"), as_of)


def logistics_driver_stats(shift_nd: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Trips, means and late trips per first driver over the last 7 and 30 days."""
    sums = _shift_sums(shift_nd, ["driver1_emp_id"], F.max("driver1_name").alias("driver1_name"),
                       F.sum("late_count").alias("late_count"))
    return _report(sums.select("*", *_means()), as_of)


def logistics_sort_nd(sort_1d: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Sort scans per organisation, city and province over the last 7 and 30 days."""
    return sum_horizons(sort_1d, [c for c in sort_1d.columns if c not in ("dt", "sort_count")], ["sort_count"], as_of)


def express_stats(receive_1d: DataFrame, deliver_1d: DataFrame, sort_1d: DataFrame, place: str | None = None,
                  as_of: dt.date = AS_OF) -> DataFrame:
    """Pickups, pickup amount, deliveries and sort scans over the last 1, 7 and 30 days.

    ``place`` is ``org``, ``city`` or ``province``; without it the report has one row for each number of days.
    """
    group = [f"{place}_id", f"{place}_name"] if place else []
    daily = _stack(group, EXPRESS_MEASURES,
                   receive_1d.withColumnsRenamed({"order_count": "receive_count", "order_amount": "receive_amount"}),
                   deliver_1d.withColumnRenamed("order_count", "deliver_count"), sort_1d)
    sums = sum_horizons(daily, group, list(EXPRESS_MEASURES), as_of, REPORT_HORIZONS)
    return _report(sums if place else all_horizons(sums, list(EXPRESS_MEASURES), REPORT_HORIZONS), as_of)


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables
# ---------------------------------------------------------------------------


def _snapshots(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_snapshot(spark, base, n) for n in names]


def _places(spark: SparkSession, base: str) -> DataFrame:
    return organisation_places(*read_tables(spark, base, "organ", "region_info"))


def _typed(spark: SparkSession, base: str, trips: DataFrame) -> DataFrame:
    return _with_truck_type(trips, *_snapshots(spark, base, "truck_info", "truck_model", "base_dic"))


def run_logistics_dim_truck(spark: SparkSession, base: str) -> DataFrame:
    return logistics_dim_truck(*_snapshots(spark, base, "truck_info", "truck_team", "truck_model", "base_dic"),
                               _places(spark, base))


def run_logistics_dim_driver(spark: SparkSession, base: str) -> DataFrame:
    return logistics_dim_driver(run_logistics_fact_trip(spark, base), run_logistics_dim_truck(spark, base))


def run_logistics_dim_shift(spark: SparkSession, base: str) -> DataFrame:
    return logistics_dim_shift(*_snapshots(spark, base, "shift_info", "line_info"))


def run_logistics_trip_1d(spark: SparkSession, base: str) -> DataFrame:
    return logistics_trip_1d(_typed(spark, base, run_logistics_fact_trip(spark, base)), _places(spark, base))


def run_logistics_shift_nd(spark: SparkSession, base: str) -> DataFrame:
    return logistics_shift_nd(_typed(spark, base, run_logistics_fact_trip(spark, base)))


def run_logistics_trip_stats(spark: SparkSession, base: str) -> DataFrame:
    return logistics_trip_stats(run_logistics_trip_1d(spark, base))


def run_logistics_truck_stats(spark: SparkSession, base: str) -> DataFrame:
    return logistics_truck_stats(run_logistics_trip_1d(spark, base))


def run_logistics_city_stats(spark: SparkSession, base: str) -> DataFrame:
    return place_stats(summaries.run_placed_daily(spark, base), run_logistics_trip_1d(spark, base), "city")


def run_logistics_org_stats(spark: SparkSession, base: str) -> DataFrame:
    return place_stats(summaries.run_placed_daily(spark, base), run_logistics_trip_1d(spark, base), "org")


def run_logistics_shift_stats(spark: SparkSession, base: str) -> DataFrame:
    return logistics_shift_stats(run_logistics_shift_nd(spark, base))


def run_logistics_line_stats(spark: SparkSession, base: str) -> DataFrame:
    return logistics_line_stats(run_logistics_shift_nd(spark, base), read_snapshot(spark, base, "line_info"))


def run_logistics_driver_stats(spark: SparkSession, base: str) -> DataFrame:
    return logistics_driver_stats(run_logistics_shift_nd(spark, base))


def run_logistics_sort_nd(spark: SparkSession, base: str) -> DataFrame:
    return logistics_sort_nd(run_logistics_sort_1d(spark, base))


def _express(spark: SparkSession, base: str, place: str | None = None) -> DataFrame:
    return express_stats(summaries.run_logistics_receive_1d(spark, base), summaries.run_logistics_deliver_1d(spark, base),
                         run_logistics_sort_1d(spark, base), place)


def run_logistics_express_stats(spark: SparkSession, base: str) -> DataFrame:
    return _express(spark, base).select("dt", "recent_days", "deliver_count", "sort_count")


def run_logistics_express_province_stats(spark: SparkSession, base: str) -> DataFrame:
    return _express(spark, base, "province")


def run_logistics_express_city_stats(spark: SparkSession, base: str) -> DataFrame:
    return _express(spark, base, "city")


def run_logistics_express_org_stats(spark: SparkSession, base: str) -> DataFrame:
    return _express(spark, base, "org")


def run_logistics_trip_reports_build(spark: SparkSession, base: str) -> DataFrame:
    """Stores the trip fact, the two summaries and the seven reports; returns each table's row count.

    Summaries read the stored fact and reports the stored summaries, so all ten describe the same trips.
    """
    out = storage.source_scoped_path(spark, table_path(base, "task_changes"), "logistics", "trips")
    counts = []

    def store(name: str, df: DataFrame) -> DataFrame:
        storage.replace_table(df, f"{out}/{name}")
        stored = storage.read_stored(spark, f"{out}/{name}")
        counts.append(stored.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")))
        return stored

    trips = _typed(spark, base, store("logistics_fact_trip", run_logistics_fact_trip(spark, base)))
    trip_1d = store("logistics_trip_1d", logistics_trip_1d(trips, _places(spark, base)))
    shift_nd = store("logistics_shift_nd", logistics_shift_nd(trips))
    placed = summaries.run_placed_daily(spark, base)
    store("logistics_trip_stats", logistics_trip_stats(trip_1d))
    store("logistics_city_stats", place_stats(placed, trip_1d, "city"))
    store("logistics_org_stats", place_stats(placed, trip_1d, "org"))
    store("logistics_shift_stats", logistics_shift_stats(shift_nd))
    store("logistics_line_stats", logistics_line_stats(shift_nd, read_snapshot(spark, base, "line_info")))
    store("logistics_driver_stats", logistics_driver_stats(shift_nd))
    store("logistics_truck_stats", logistics_truck_stats(trip_1d))
    return reduce(DataFrame.unionByName, counts)
