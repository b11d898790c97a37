"""Logistics facts from the waybill and cargo change logs.

One milestone operator serves all eight transaction facts: the first change
at which a waybill reached a status, joined to the waybill's live cargo lines
(cargo grain).  The status history, the current state, the versioned history
and the accumulating order-process snapshot come from the same change-log
operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions.columns import OPEN_END_DATE
from quaystone.operators.changes import latest_changes, latest_state, status_transitions, versioned_history
from quaystone.plans.logistics.base import (
    CANCELLED,
    CARGO_COLUMNS,
    DELIVERED,
    DISPATCHED,
    PAID,
    PICKED_UP,
    PLACED,
    SIGNED,
    TRANSFER_FINISHED,
    WAYBILL_COLUMNS,
    date_part,
    live_cargo,
    read_logistics,
)

# Waybill columns carried by the cargo-grain facts (the address is left out).
FACT_WAYBILL_COLUMNS = [
    "order_no", "status", "collect_type", "user_id", "receiver_complex_id", "receiver_province_id",
    "receiver_city_id", "receiver_district_id", "receiver_name", "sender_complex_id", "sender_province_id",
    "sender_city_id", "sender_district_id", "sender_name", "cargo_num", "amount", "estimate_arrive_time", "distance",
]

# Milestone facts: status reached, name of the time column, whether the payment type is carried.
MILESTONES = {
    "order": (PLACED, "order_time", False),
    "paid": (PAID, "payment_time", True),
    "cancelled": (CANCELLED, "cancel_time", False),
    "received": (PICKED_UP, "receive_time", True),
    "dispatched": (DISPATCHED, "dispatch_time", True),
    "transferred": (TRANSFER_FINISHED, "bound_finish_time", True),
    "delivered": (DELIVERED, "deliver_suc_time", True),
    "signed": (SIGNED, "sign_time", True),
}


def logistics_status_transitions(waybill_changes: DataFrame) -> DataFrame:
    """First time each waybill reached each status: placing uses the create time, the rest the update time."""
    t = status_transitions(waybill_changes)
    reached = F.when(F.col("value") == PLACED, F.col("after.create_time")).otherwise(F.col("after.update_time"))
    return t.select(F.col("key").alias("id"), F.col("value").alias("status"), reached.alias("reached_time"), "ts")


def milestone_fact(waybill_changes: DataFrame, cargo_changes: DataFrame, milestone: str) -> DataFrame:
    """Cargo-grain fact of waybills that reached a milestone status.

    Waybill columns, status and ``ts`` come from the change that reached the
    status; a later delete does not remove the row.
    """
    status, time_col, with_payment = MILESTONES[milestone]
    reached = status_transitions(waybill_changes).where(F.col("value") == status)
    time_field = "create_time" if status == PLACED else "update_time"
    waybills = reached.select(
        F.col("key").cast("string").alias("_waybill"),
        *[F.col(f"after.{c}").alias(c) for c in FACT_WAYBILL_COLUMNS],
        "ts",
        F.col(f"after.{time_field}").alias(time_col),
        *([F.col("after.payment_type").alias("payment_type")] if with_payment else []),
    )
    cargo = live_cargo(cargo_changes)
    joined = cargo.join(waybills, cargo["order_id"] == waybills["_waybill"], "inner").drop("_waybill")
    return joined.select(*CARGO_COLUMNS, *FACT_WAYBILL_COLUMNS, "ts", time_col,
                         *(["payment_type"] if with_payment else []))


def logistics_waybill_latest(waybill_changes: DataFrame) -> DataFrame:
    """Current state of every waybill; waybills whose newest change is a delete drop out."""
    return latest_state(waybill_changes).select(*WAYBILL_COLUMNS)


def logistics_waybill_history(waybill_changes: DataFrame) -> DataFrame:
    """Versioned waybill history, one version per change day."""
    return versioned_history(waybill_changes).select(*WAYBILL_COLUMNS, "start_date", "end_date")


def logistics_order_process(waybill_changes: DataFrame, cargo_changes: DataFrame) -> DataFrame:
    """Accumulating snapshot per live cargo line of a live waybill: state, start date and end date.

    The process ends on the first day the waybill was signed or cancelled.
    """
    newest = latest_changes(waybill_changes).where(F.col("op") != "d")
    terminal = (logistics_status_transitions(waybill_changes)
                .where(F.col("status").isin(SIGNED, CANCELLED))
                .groupBy("id").agg(F.min("reached_time").alias("_end_time")))
    waybills = newest.select(
        F.col("key").alias("_wid"),
        *[F.col(f"after.{c}").alias(c) for c in FACT_WAYBILL_COLUMNS],
        "ts",
        F.col("after.create_time").alias("order_time"),
        F.col("after.payment_type").alias("payment_type"),
    ).join(terminal.withColumnRenamed("id", "_wid"), "_wid", "left")
    cargo = live_cargo(cargo_changes)
    joined = cargo.join(waybills, cargo["order_id"] == waybills["_wid"].cast("string"), "inner")
    return joined.select(
        *CARGO_COLUMNS, *FACT_WAYBILL_COLUMNS, "ts", "order_time", "payment_type",
        date_part("order_time").alias("start_date"),
        F.coalesce(date_part("_end_time"), F.lit(OPEN_END_DATE)).alias("end_date"),
    )


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables
# ---------------------------------------------------------------------------


def _milestone_runner(milestone: str):
    def run(spark: SparkSession, base: str) -> DataFrame:
        t = read_logistics(spark, base)
        return milestone_fact(t.waybill_changes, t.cargo_changes, milestone)

    run.__name__ = f"run_logistics_fact_{milestone}"
    run.__doc__ = f"Cargo-grain fact of waybills {milestone} (status {MILESTONES[milestone][0]})."
    return run


run_logistics_fact_order = _milestone_runner("order")
run_logistics_fact_paid = _milestone_runner("paid")
run_logistics_fact_cancelled = _milestone_runner("cancelled")
run_logistics_fact_received = _milestone_runner("received")
run_logistics_fact_dispatched = _milestone_runner("dispatched")
run_logistics_fact_transferred = _milestone_runner("transferred")
run_logistics_fact_delivered = _milestone_runner("delivered")
run_logistics_fact_signed = _milestone_runner("signed")


def run_logistics_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    return logistics_status_transitions(read_logistics(spark, base).waybill_changes)


def run_logistics_waybill_latest(spark: SparkSession, base: str) -> DataFrame:
    return logistics_waybill_latest(read_logistics(spark, base).waybill_changes)


def run_logistics_waybill_history(spark: SparkSession, base: str) -> DataFrame:
    return logistics_waybill_history(read_logistics(spark, base).waybill_changes)


def run_logistics_order_process(spark: SparkSession, base: str) -> DataFrame:
    t = read_logistics(spark, base)
    return logistics_order_process(t.waybill_changes, t.cargo_changes)


def logistics_status_daily(waybill_changes: DataFrame) -> DataFrame:
    """Status funnel per day: how many waybills first reached each status on each date.

    Dated by the reaching change's time (create time for placing, update time
    otherwise), from the status transitions; one row per date and status.
    """
    t = logistics_status_transitions(waybill_changes)
    return t.groupBy(date_part("reached_time").alias("dt"), "status").agg(
        F.count(F.lit(1)).cast("long").alias("waybill_count"))


def run_logistics_status_daily(spark: SparkSession, base: str) -> DataFrame:
    return logistics_status_daily(read_logistics(spark, base).waybill_changes)
