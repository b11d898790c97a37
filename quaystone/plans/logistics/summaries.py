"""Logistics summaries (1-day, n-day, to-date) and the reports built on them.

Amounts sit on cargo-grain rows, so every measure first reduces a fact to one
row per waybill and group (count the waybill once, add its amount once) and
then aggregates.  n-day and report horizons reuse the daily sums: each daily
row is exploded into the horizons whose window holds its date and grouped
once, instead of one scan per horizon.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.operators.joins import broadcast_small
from quaystone.plans.logistics.base import date_part, district_lookup, read_logistics
from quaystone.plans.logistics.facts import milestone_fact
from quaystone.plans.serving import publish_all, unique_key_check

AS_OF = dt.date(2025, 3, 31)
ND_HORIZONS = (7, 30)
REPORT_HORIZONS = (1, 7, 30)


def _zero_amount() -> Column:
    return F.lit(0).cast("decimal(16,2)")


def _with_place(fact: DataFrame, lookup: DataFrame, district_col: str) -> DataFrame:
    """Adds the station, city and province of a district; districts are few, so the fact is not shuffled for them."""
    place = broadcast_small(lookup.withColumnRenamed("district_id", "_district"))
    return fact.join(place, F.col(district_col).try_cast("long") == F.col("_district"), "left").drop("_district")


def per_waybill(fact: DataFrame, keys: Sequence[str], with_amount: bool = True) -> DataFrame:
    """Per group: distinct waybills and (optionally) the sum of their amounts, each waybill once."""
    once = fact.groupBy(*keys, "order_id").agg(F.max("amount").alias("_amount"))
    aggs = [F.count(F.lit(1)).alias("order_count")]
    if with_amount:
        aggs.append(F.sum("_amount").cast("decimal(16,2)").alias("order_amount"))
    return once.groupBy(*keys).agg(*aggs)


def logistics_order_1d(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily placed waybills and amount per sender station, city and cargo type."""
    f = _with_place(orders, lookup, "sender_district_id").withColumn("dt", date_part("order_time"))
    out = per_waybill(f, ["dt", "org_id", "org_name", "city_id", "city_name", "cargo_type"])
    return out.select("dt", "org_id", "org_name", "city_id", "city_name", "cargo_type", "order_count", "order_amount")


def logistics_receive_1d(received: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily picked-up waybills and amount per sender station, city and province."""
    f = _with_place(received, lookup, "sender_district_id").withColumn("dt", date_part("receive_time"))
    out = per_waybill(f, ["dt", "org_id", "org_name", "city_id", "city_name", "province_id", "province_name"])
    return out.select("dt", "org_id", "org_name", "city_id", "city_name", "province_id", "province_name",
                      "order_count", "order_amount")


def logistics_deliver_1d(delivered: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily delivered waybills per receiver station, city and province."""
    f = _with_place(delivered, lookup, "receiver_district_id").withColumn("dt", date_part("deliver_suc_time"))
    out = per_waybill(f, ["dt", "org_id", "org_name", "city_id", "city_name", "province_id", "province_name"],
                      with_amount=False)
    return out.select("dt", "org_id", "org_name", "city_id", "city_name", "province_id", "province_name",
                      "order_count")


def logistics_dispatch_1d(dispatched: DataFrame) -> DataFrame:
    """Daily dispatched waybill count and amount."""
    return per_waybill(dispatched.withColumn("dt", date_part("dispatch_time")), ["dt"]).select(
        "dt", "order_count", "order_amount")


def horizon_rows(df: DataFrame, date_col: Column, as_of: dt.date, horizons: Sequence[int]) -> DataFrame:
    """Each row once per horizon N whose window (N dates ending at ``as_of``) holds its date."""
    age = F.datediff(F.lit(as_of), F.to_date(date_col))
    h = F.explode(F.filter(F.array(*[F.lit(n) for n in horizons]), lambda n: (age >= 0) & (age < n)))
    return df.select("*", h.alias("_h")).withColumn("recent_days", F.col("_h").cast("tinyint")).drop("_h")


def sum_horizons(daily: DataFrame, group: Sequence[str], measures: Sequence[str], as_of: dt.date,
                 horizons: Sequence[int] = ND_HORIZONS) -> DataFrame:
    """Sums of daily measures per group over the last N dates, for each horizon N."""
    rows = horizon_rows(daily, F.col("dt"), as_of, horizons)
    aggs = [F.sum(m).cast(daily.schema[m].dataType).alias(m) for m in measures]
    return rows.groupBy(*group, "recent_days").agg(*aggs)


def logistics_order_nd(order_1d: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    group = ["org_id", "org_name", "city_id", "city_name", "cargo_type"]
    return sum_horizons(order_1d, group, ["order_count", "order_amount"], as_of)


def logistics_receive_nd(receive_1d: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    group = ["org_id", "org_name", "city_id", "city_name", "province_id", "province_name"]
    return sum_horizons(receive_1d, group, ["order_count", "order_amount"], as_of)


def logistics_deliver_nd(deliver_1d: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    group = ["org_id", "org_name", "city_id", "city_name", "province_id", "province_name"]
    return sum_horizons(deliver_1d, group, ["order_count"], as_of)


def all_horizons(sums: DataFrame, measures: Sequence[str], horizons: Sequence[int]) -> DataFrame:
    """Exactly one row per horizon, zeros where the window is empty.

    The horizon list is exploded from one aggregate row, so no literal table
    or cross join is needed; the sums (at most one row per horizon) are then
    attached by a join on the horizon.
    """
    keys = sums.agg(F.count(F.lit(1)).alias("_n")).select(
        F.explode(F.array(*[F.lit(n).cast("tinyint") for n in horizons])).alias("recent_days"))
    out = keys.join(sums, "recent_days", "left")
    return out.select("recent_days", *[
        F.coalesce(F.col(m), F.lit(0).cast(sums.schema[m].dataType)).alias(m) for m in measures])


def logistics_dispatch_nd(dispatch_1d: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    sums = sum_horizons(dispatch_1d, [], ["order_count", "order_amount"], as_of)
    return all_horizons(sums, ["order_count", "order_amount"], ND_HORIZONS)


def logistics_dispatch_td(dispatch_1d: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Dispatched waybills and amount to date: the sum of every daily row up to ``as_of``."""
    upto = dispatch_1d.where(F.col("dt") <= F.lit(as_of.isoformat()))
    return upto.agg(F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("order_count"),
                    F.coalesce(F.sum("order_amount"), _zero_amount()).cast("decimal(16,2)").alias("order_amount"))


def daily_changes(before: DataFrame | None, daily: DataFrame) -> DataFrame:
    """What has been added to each date's count and amount since ``before``; dates that stayed the same have no row.

    A date can lose as well as gain: a late row may move a waybill to another date or correct its amount.
    """
    signed = daily.select("dt", "order_count", "order_amount")
    if before is not None:
        signed = signed.unionByName(before.select("dt", (-F.col("order_count")).alias("order_count"),
                                                  (-F.col("order_amount")).alias("order_amount")))
    return signed.groupBy("dt").agg(
        F.sum("order_count").alias("order_count"), F.sum("order_amount").cast("decimal(16,2)").alias("order_amount"),
    ).where("order_count <> 0 or order_amount <> 0")


def advance_to_date(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """The next day's to-date row: the previous to-date row plus what has changed in any date since."""
    both = previous.select("order_count", "order_amount").unionByName(changes.select("order_count", "order_amount"))
    return both.agg(F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("order_count"),
                    F.coalesce(F.sum("order_amount"), _zero_amount()).cast("decimal(16,2)").alias("order_amount"))


def logistics_transferred_td(transferred: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Transfer-finished waybills (finish date on or before ``as_of``) and their amount, each once."""
    upto = transferred.where(date_part("bound_finish_time") <= F.lit(as_of.isoformat()))
    once = upto.groupBy("order_id").agg(F.max("amount").alias("_amount"))
    return once.agg(F.count(F.lit(1)).cast("long").alias("order_count"),
                    F.coalesce(F.sum("_amount"), _zero_amount()).cast("decimal(16,2)").alias("order_amount"))


def logistics_in_transit(dispatch_td: DataFrame, transferred_td: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Dispatched minus transfer-finished, to date (may be negative); both inputs are one-row totals."""
    d = dispatch_td.select(F.col("order_count").alias("_dc"), F.col("order_amount").alias("_da"))
    t = transferred_td.select(F.col("order_count").alias("_tc"), F.col("order_amount").alias("_ta"))
    return d.crossJoin(t).select(
        F.lit(as_of.isoformat()).alias("dt"),
        (F.col("_dc") - F.col("_tc")).cast("long").alias("bounding_order_count"),
        (F.col("_da") - F.col("_ta")).cast("decimal(16,2)").alias("bounding_order_amount"),
    )


def logistics_handling_stats(receive_1d: DataFrame, dispatch_1d: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Pickups and dispatches, counts and amounts, for the last 1, 7 and 30 dates."""
    r = receive_1d.select("dt", F.col("order_count").alias("receive_order_count"),
                          F.col("order_amount").alias("receive_order_amount"),
                          F.lit(0).cast("long").alias("dispatch_order_count"),
                          _zero_amount().alias("dispatch_order_amount"))
    d = dispatch_1d.select("dt", F.lit(0).cast("long").alias("receive_order_count"),
                           _zero_amount().alias("receive_order_amount"),
                           F.col("order_count").alias("dispatch_order_count"),
                           F.col("order_amount").alias("dispatch_order_amount"))
    measures = ["receive_order_count", "receive_order_amount", "dispatch_order_count", "dispatch_order_amount"]
    sums = sum_horizons(r.unionByName(d), [], measures, as_of, REPORT_HORIZONS)
    return all_horizons(sums, measures, REPORT_HORIZONS).select(
        F.lit(as_of.isoformat()).alias("dt"), "recent_days", *measures)


def logistics_order_stats(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Placed waybills and amount for the last 1, 7 and 30 dates, each waybill once."""
    once = orders.groupBy("order_id").agg(F.max("amount").alias("amount"), F.min("order_time").alias("order_time"))
    rows = horizon_rows(once, date_part("order_time"), as_of, REPORT_HORIZONS)
    sums = rows.groupBy("recent_days").agg(F.count(F.lit(1)).cast("long").alias("order_count"),
                                           F.sum("amount").cast("decimal(16,2)").alias("order_amount"))
    return all_horizons(sums, ["order_count", "order_amount"], REPORT_HORIZONS).select(
        F.lit(as_of.isoformat()).alias("dt"), "recent_days", "order_count", "order_amount")


def logistics_cargo_type_stats(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Placed waybills and amount per cargo type and horizon; a mixed waybill counts under each type."""
    once = orders.groupBy("order_id", "cargo_type").agg(F.max("amount").alias("amount"),
                                                        F.min("order_time").alias("order_time"))
    rows = horizon_rows(once, date_part("order_time"), as_of, REPORT_HORIZONS)
    out = rows.groupBy("recent_days", "cargo_type").agg(
        F.count(F.lit(1)).cast("long").alias("order_count"),
        F.sum("amount").cast("decimal(16,2)").alias("order_amount"))
    return out.select(F.lit(as_of.isoformat()).alias("dt"), "recent_days", "cargo_type", "order_count",
                      "order_amount")


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables
# ---------------------------------------------------------------------------


def _fact(spark: SparkSession, base: str, milestone: str) -> DataFrame:
    t = read_logistics(spark, base)
    return milestone_fact(t.waybill_changes, t.cargo_changes, milestone)


def _lookup(spark: SparkSession, base: str) -> DataFrame:
    t = read_logistics(spark, base)
    return district_lookup(t.organ, t.region_info)


def run_logistics_order_1d(spark: SparkSession, base: str) -> DataFrame:
    return logistics_order_1d(_fact(spark, base, "order"), _lookup(spark, base))


def run_placed_daily(spark: SparkSession, base: str) -> DataFrame:
    """Placed waybills and amount per day, sender station and city, each waybill once whatever its cargo types."""
    placed = _with_place(_fact(spark, base, "order"), _lookup(spark, base), "sender_district_id")
    return per_waybill(placed.withColumn("dt", date_part("order_time")), ["dt", "org_id", "org_name", "city_id", "city_name"])


def run_logistics_receive_1d(spark: SparkSession, base: str) -> DataFrame:
    return logistics_receive_1d(_fact(spark, base, "received"), _lookup(spark, base))


def run_logistics_deliver_1d(spark: SparkSession, base: str) -> DataFrame:
    return logistics_deliver_1d(_fact(spark, base, "delivered"), _lookup(spark, base))


def run_logistics_dispatch_1d(spark: SparkSession, base: str) -> DataFrame:
    return logistics_dispatch_1d(_fact(spark, base, "dispatched"))


def run_logistics_order_nd(spark: SparkSession, base: str) -> DataFrame:
    return logistics_order_nd(run_logistics_order_1d(spark, base))


def run_logistics_receive_nd(spark: SparkSession, base: str) -> DataFrame:
    return logistics_receive_nd(run_logistics_receive_1d(spark, base))


def run_logistics_deliver_nd(spark: SparkSession, base: str) -> DataFrame:
    return logistics_deliver_nd(run_logistics_deliver_1d(spark, base))


def run_logistics_dispatch_nd(spark: SparkSession, base: str) -> DataFrame:
    return logistics_dispatch_nd(run_logistics_dispatch_1d(spark, base))


def run_logistics_dispatch_td(spark: SparkSession, base: str) -> DataFrame:
    return logistics_dispatch_td(run_logistics_dispatch_1d(spark, base))


def run_logistics_transferred_td(spark: SparkSession, base: str) -> DataFrame:
    return logistics_transferred_td(_fact(spark, base, "transferred"))


def run_logistics_in_transit(spark: SparkSession, base: str) -> DataFrame:
    return logistics_in_transit(run_logistics_dispatch_td(spark, base), run_logistics_transferred_td(spark, base))


def run_logistics_handling_stats(spark: SparkSession, base: str) -> DataFrame:
    return logistics_handling_stats(run_logistics_receive_1d(spark, base), run_logistics_dispatch_1d(spark, base))


def run_logistics_order_stats(spark: SparkSession, base: str) -> DataFrame:
    return logistics_order_stats(_fact(spark, base, "order"))


def run_logistics_cargo_type_stats(spark: SparkSession, base: str) -> DataFrame:
    return logistics_cargo_type_stats(_fact(spark, base, "order"))


def run_report_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Key check of the cargo-type report on (dt, recent_days, cargo_type)."""
    return unique_key_check(run_logistics_cargo_type_stats(spark, base), ["dt", "recent_days", "cargo_type"])


def serving_reports(spark: SparkSession, base: str) -> dict[str, tuple[DataFrame, list[str]]]:
    return {
        "logistics_handling_stats": (run_logistics_handling_stats(spark, base), ["dt", "recent_days"]),
        "logistics_in_transit": (run_logistics_in_transit(spark, base), ["dt"]),
        "logistics_order_stats": (run_logistics_order_stats(spark, base), ["dt", "recent_days"]),
        "logistics_cargo_type_stats": (run_logistics_cargo_type_stats(spark, base), ["dt", "recent_days", "cargo_type"]),
    }


def run_logistics_serving_export(spark: SparkSession, base: str) -> DataFrame:
    """Publishes the four reports; a rerun for the same day replaces only that day's rows."""
    reports = serving_reports(spark, base)
    return publish_all(spark, reports, "logistics", {name: ["dt"] for name in reports})
