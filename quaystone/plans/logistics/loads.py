"""Scheduled logistics loads: the incremental history merge and the daily chain.

Both store every step under a folder of their own and read stored steps
back, which cuts the lineage between days and lets a stopped run resume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.operators.changes import versioned_history
from quaystone.operators.daily_merge import DailyMerge
from quaystone.plans.logistics import summaries as S
from quaystone.plans.logistics.base import WAYBILL_COLUMNS, LogisticsTables, district_lookup, read_logistics
from quaystone.plans.logistics.facts import milestone_fact
from quaystone.plans.serving import publish_all
from quaystone.sources import storage
from quaystone.sources.tables import table_path


def _histories(rows: DataFrame) -> DataFrame:
    # A key computed anew would make Spark shuffle the rows again, although all rows of a key are together.
    return versioned_history(rows, key_field=None, within=["as_of"])


def history_load(spark: SparkSession, out: str, days_per_run: int = 100) -> DailyMerge:
    """The stored waybill history under ``out``; a waybill with new rows is rebuilt from all that landed of it."""
    return DailyMerge(spark, out, _histories, days_per_run=days_per_run)


def merge_history_daily(spark: SparkSession, changes: DataFrame, out: str, rerun: Collection[str] = ()) -> DataFrame:
    """Merges all landing days with new rows into the stored history, and those in ``rerun`` again; returns it."""
    landed = changes.withColumn("key", F.coalesce("after.id", "before.id"))
    return history_load(spark, out).merge(landed, rerun).select(*WAYBILL_COLUMNS, "start_date", "end_date")


def run_logistics_history_daily_merge(spark: SparkSession, base: str) -> DataFrame:
    t = read_logistics(spark, base)
    out = storage.source_scoped_path(spark, table_path(base, "waybill_changes"), "logistics", "history_merge",
                                     shape=",".join([*WAYBILL_COLUMNS, "start_date", "end_date", "by key range"]))
    return merge_history_daily(spark, t.waybill_changes, out)


def _loaded_before(spark: SparkSession, out: str, day: str) -> str | None:
    """The newest day before ``day`` whose to-date row is stored."""
    try:
        days = spark.read.parquet(f"{out}/dws/dispatch_td").select(F.col("dt").cast("string").alias("dt"))
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return days.where(F.col("dt") < day).agg(F.max("dt")).first()[0]


def carry_dispatch_total(spark: SparkSession, out: str, day: str) -> None:
    """Stores the to-date dispatch row of ``day``: that of the day loaded before plus the dates changed since.

    Late rows change dates long past.  The changes are stored too, so they tell which dates a day corrected.
    A day loaded again is carried from the same row as before; days after it keep what they were given.
    """
    before = _loaded_before(spark, out, day)
    daily, earlier = (spark.read.parquet(f"{out}/dws/dispatch_1d/dt={d}").where(F.col("dt") <= d) if d else None
                      for d in (day, before))
    storage.replace_table(S.daily_changes(earlier, daily), f"{out}/dws/dispatch_1d_changes/loaded={day}")
    changes = spark.read.parquet(f"{out}/dws/dispatch_1d_changes/loaded={day}")
    total = spark.read.parquet(f"{out}/dws/dispatch_td/dt={before}") if before else changes.limit(0)
    storage.replace_table(S.advance_to_date(total, changes), f"{out}/dws/dispatch_td/dt={day}")


def daily_load(spark: SparkSession, t: LogisticsTables, out: str, as_of: dt.date = S.AS_OF) -> DataFrame:
    """The day's chain: facts, 1-day, n-day and to-date summaries, reports and the serving export.

    Facts are rebuilt from every change landed up to ``as_of`` and stored;
    the summaries read the stored facts, the reports the stored summaries.
    The to-date dispatch row is carried from the day loaded before.  Returns the
    serving export status.
    """
    day = as_of.isoformat()
    landed_w = t.waybill_changes.where(F.col("dt") <= day)
    landed_c = t.cargo_changes.where(F.col("dt") <= day)
    for m in ("order", "received", "dispatched", "transferred", "delivered"):
        storage.replace_table(milestone_fact(landed_w, landed_c, m), f"{out}/dwd/{m}/dt={day}")
    fact = {m: spark.read.parquet(f"{out}/dwd/{m}/dt={day}")
            for m in ("order", "received", "dispatched", "transferred", "delivered")}
    lookup = district_lookup(t.organ, t.region_info)
    one_day = {
        "order_1d": S.logistics_order_1d(fact["order"], lookup),
        "receive_1d": S.logistics_receive_1d(fact["received"], lookup),
        "dispatch_1d": S.logistics_dispatch_1d(fact["dispatched"]),
        "deliver_1d": S.logistics_deliver_1d(fact["delivered"], lookup),
    }
    for name, df in one_day.items():
        storage.replace_table(df, f"{out}/dws/{name}/dt={day}")
    d1 = {name: spark.read.parquet(f"{out}/dws/{name}/dt={day}") for name in one_day}
    n_day = {
        "order_nd": S.logistics_order_nd(d1["order_1d"], as_of),
        "receive_nd": S.logistics_receive_nd(d1["receive_1d"], as_of),
        "dispatch_nd": S.logistics_dispatch_nd(d1["dispatch_1d"], as_of),
        "deliver_nd": S.logistics_deliver_nd(d1["deliver_1d"], as_of),
    }
    for name, df in n_day.items():
        storage.replace_table(df, f"{out}/dws/{name}/dt={day}")
    carry_dispatch_total(spark, out, day)
    transferred_td = S.logistics_transferred_td(fact["transferred"], as_of)
    storage.replace_table(transferred_td, f"{out}/dws/transferred_td/dt={day}")
    reports = {
        "logistics_handling_stats": (S.logistics_handling_stats(d1["receive_1d"], d1["dispatch_1d"], as_of),
                                     ["dt", "recent_days"]),
        "logistics_in_transit": (S.logistics_in_transit(spark.read.parquet(f"{out}/dws/dispatch_td/dt={day}"),
                                                        spark.read.parquet(f"{out}/dws/transferred_td/dt={day}"),
                                                        as_of), ["dt"]),
        "logistics_order_stats": (S.logistics_order_stats(fact["order"], as_of), ["dt", "recent_days"]),
        "logistics_cargo_type_stats": (S.logistics_cargo_type_stats(fact["order"], as_of),
                                       ["dt", "recent_days", "cargo_type"]),
    }
    return publish_all(spark, reports, "logistics_daily", {name: ["dt"] for name in reports})


def run_logistics_daily_load(spark: SparkSession, base: str) -> DataFrame:
    out = storage.source_scoped_path(spark, table_path(base, "waybill_changes"), "logistics", "daily")
    return daily_load(spark, read_logistics(spark, base), out)
