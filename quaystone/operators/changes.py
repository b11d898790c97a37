"""Change-log operators: newest state, first time a field reached a value, versioned history.

A change log holds envelopes ``{op, after, before, ts}`` with ``op`` one of
``r`` (snapshot), ``c`` (insert), ``u`` (update) and ``d`` (delete).  Changes
of one key are ordered by ``ts`` and then ``after.update_time``; exact replays
count once.  Every operator here is a grouping by key with an aggregate that
Spark combines map-side (``max``/``min`` of an ordering struct), or a window
over one key's own changes, so a key with very many changes is reduced before
the shuffle and no key's history is collected into one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystone.functions.columns import OPEN_END_DATE, epoch_millis_to_ntz

INSERT_OPS = ("r", "c", "u")
DELETE_OP = "d"
LOCAL_ZONE_HOURS = 8  # change days are GMT+8 calendar days


def with_key(changes: DataFrame, key_field: str = "id") -> DataFrame:
    """The key lifted out of the row images as ``key``."""
    return changes.withColumn("key", F.coalesce(F.col(f"after.{key_field}"), F.col(f"before.{key_field}")))


def keyed(changes: DataFrame, key_field: str = "id") -> DataFrame:
    """Exact replays removed and the key lifted out of the row images as ``key``."""
    return with_key(changes.dropDuplicates(), key_field)


def change_order(extra: Sequence[str | Column] = ()) -> Column:
    """The ordering of a key's changes: ``ts``, then ``after.update_time``, then a full tie-break."""
    return F.struct(
        F.col("ts").alias("ts"),
        F.col("after.update_time").alias("update_time"),
        F.col("op").alias("op"),
        F.col("after").alias("after"),
        *extra,
    )


def latest_changes(changes: DataFrame, key_field: str = "id") -> DataFrame:
    """The newest change per key: ``key``, ``op``, ``after``, ``ts`` (deletes included)."""
    newest = keyed(changes, key_field).groupBy("key").agg(F.max(change_order()).alias("m"))
    return newest.select("key", F.col("m.op").alias("op"), F.col("m.after").alias("after"), F.col("m.ts").alias("ts"))


def latest_state(changes: DataFrame, key_field: str = "id", drop_soft_deleted: bool = False) -> DataFrame:
    """The after image of each key's newest change; keys whose newest change is a delete drop out.

    With ``drop_soft_deleted`` an image flagged ``is_deleted = '1'`` drops out too.
    """
    newest = latest_changes(changes, key_field).where(F.col("op") != DELETE_OP)
    if drop_soft_deleted:
        newest = newest.where(F.coalesce(F.col("after.is_deleted"), F.lit("0")) != "1")
    return newest.select("after.*", F.col("ts").alias("_ts"))


def status_transitions(changes: DataFrame, field: str = "status", key_field: str = "id") -> DataFrame:
    """First change at which each key's ``field`` took each value.

    A change reaches value ``v`` when it is a snapshot, insert or update whose
    ``after`` holds ``v`` while ``before`` is NULL or held something else.
    Returns ``key``, ``value`` and the reaching change's ``ts`` and ``after``.
    """
    k = keyed(changes, key_field)
    after_v = F.col(f"after.{field}")
    reached = k.where(F.col("op").isin(*INSERT_OPS) & after_v.isNotNull()
                      & (F.col("before").isNull() | ~F.col(f"before.{field}").eqNullSafe(after_v)))
    first = reached.groupBy("key", after_v.alias("value")).agg(F.min(change_order()).alias("m"))
    return first.select("key", "value", F.col("m.ts").alias("ts"), F.col("m.after").alias("after"))


def local_day(ts_millis: str | Column = "ts", zone_hours: int = LOCAL_ZONE_HOURS) -> Column:
    """Calendar day of an epoch-millisecond instant in a fixed-offset zone."""
    c = F.col(ts_millis) if isinstance(ts_millis, str) else ts_millis
    return F.to_date(F.timestamp_add("HOUR", F.lit(zone_hours), epoch_millis_to_ntz(c)))


def versioned_history(changes: DataFrame, key_field: str | None = "id", within: Sequence[str] = ()) -> DataFrame:
    """Slowly changing history (type 2): one version per key and change day.

    Without ``key_field``, ``changes`` hold their ``key`` already; if they are partitioned by it, they stay where they are.

    With ``within``, changes that differ in those columns have histories of their own; the columns and ``key`` are
    then part of the result.

    The day's last change gives the version, starting that day.  A version
    ends the day before the next version starts, or ``9999-12-31``.  A delete
    adds no version: it closes the open version on the day before its day, or
    on its day when that version started the same day (the day's last
    non-delete change then gives that one-day version).
    """
    # A maximum is the same with and without replays, so they need no removal here.
    k = (with_key(changes, key_field) if key_field else changes).withColumn("_day", local_day())
    per_day = k.groupBy("key", *within, "_day").agg(
        F.max(F.struct("ts", "after.update_time", "op")).alias("_last"),
        F.max(F.when(F.col("op") != DELETE_OP, change_order())).alias("_last_live"),
    )
    days = per_day.select(
        "key", *within, "_day",
        (F.col("_last.op") == DELETE_OP).alias("_ends_deleted"),
        F.col("_last_live.after").alias("_image"),
    )
    # The next day that starts a version, and the next day that ended in a delete.
    w = Window.partitionBy("key", *within).orderBy("_day")
    following = w.rowsBetween(1, Window.unboundedFollowing)
    versions = days.select(
        "*",
        F.min(F.when(F.col("_ends_deleted"), F.col("_day"))).over(following).alias("_next_delete"),
        F.min(F.when(F.col("_image").isNotNull(), F.col("_day"))).over(following).alias("_next_version"),
    ).where(F.col("_image").isNotNull())
    close_by_version = F.date_sub("_next_version", 1)
    close_by_delete = F.date_sub("_next_delete", 1)
    end = F.when(F.col("_ends_deleted"), F.col("_day")).otherwise(
        F.least(close_by_version, close_by_delete))
    return versions.select(
        *(["key", *within] if within else []),
        "_image.*",
        F.date_format("_day", "yyyy-MM-dd").alias("start_date"),
        F.coalesce(F.date_format(end, "yyyy-MM-dd"), F.lit(OPEN_END_DATE)).alias("end_date"),
    )


def unbroken_runs(rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Numbers, as ``run``, the unbroken runs of equal ``values`` in each key's rows as ``order`` sorts them.

    A value that comes back after another starts a new run; NULL equals NULL.
    """
    along = Window.partitionBy(key).orderBy(*order)
    now = F.struct(*values)
    starts = F.row_number().over(along) == 1
    return rows.withColumn("_new", (starts | ~F.lag(now).over(along).eqNullSafe(now)).cast("int")).withColumn(
        "run", F.sum("_new").over(along)).drop("_new")
