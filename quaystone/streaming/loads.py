"""Incremental loads with Structured Streaming.

Both streams keep their progress in a checkpoint under the shared folder, so
a stopped load restarted with the same folders resumes where the stored
progress ended: the file sink's log makes page-view output exactly-once, and
the waybill state keeps one aggregate per waybill in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.operators.changes import DELETE_OP, change_order
from quaystone.plans.commerce import commerce_page_view, page_view_schema
from quaystone.plans.logistics.base import WAYBILL_COLUMNS
from quaystone.sources import storage
from quaystone.sources.tables import read_stream, table_path


def stream_page_views(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Runs the page-view load over every landed log line not yet processed; returns the stored fact.

    ``lines`` is a streaming DataFrame of raw lines; each micro-batch is
    flattened exactly like the batch page-view job and appended by the file
    sink, whose commit log keeps a restart from losing or repeating any
    line's output.
    """
    query = (commerce_page_view(lines).writeStream.format("parquet")
             .option("checkpointLocation", f"{out}/_progress")
             .option("path", f"{out}/page_view")
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.schema(page_view_schema()).parquet(f"{out}/page_view")


def _write_changed_states(batch: DataFrame, batch_id: int, out: str) -> None:
    """Stores the waybills whose newest change moved in this micro-batch.

    Each batch writes its own folder and overwrites it, so a batch replayed
    after a failure writes the same rows again instead of adding copies.
    """
    batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/changed/batch_id={batch_id}")


def waybill_state(spark: SparkSession, out: str) -> DataFrame:
    """The current waybill table from the stored per-batch changes: the newest change per waybill, live only."""
    changed = spark.read.parquet(f"{out}/changed")
    newest = changed.groupBy("key").agg(F.max(F.struct("m", "batch_id")).alias("n"))
    live = newest.where(F.col("n.m.op") != DELETE_OP)
    return live.select(*[F.col(f"n.m.after.{c}").alias(c) for c in WAYBILL_COLUMNS])


def stream_waybill_state(spark: SparkSession, changes: DataFrame, out: str) -> DataFrame:
    """Keeps each waybill's newest change up to date while the change log is read as a stream.

    The running ``max`` of the change ordering per waybill lives in the state
    store (late and replayed rows cannot move it backwards); in update mode
    every micro-batch emits only the waybills whose newest change moved.
    """
    keyed = changes.withColumn("key", F.coalesce(F.col("after.id"), F.col("before.id")))
    newest = keyed.groupBy("key").agg(F.max(change_order()).alias("m"))
    query = (newest.writeStream.outputMode("update")
             .option("checkpointLocation", f"{out}/_progress")
             .foreachBatch(lambda df, bid: _write_changed_states(df, bid, out))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return waybill_state(spark, out)


def run_commerce_page_sessions_stream(spark: SparkSession, base: str) -> DataFrame:
    out = storage.source_scoped_path(spark, table_path(base, "app_log"), "streams", "page_view",
                                     shape=page_view_schema().json())
    return stream_page_views(spark, read_stream(spark, base, "app_log"), out)


def run_logistics_waybill_state_stream(spark: SparkSession, base: str) -> DataFrame:
    out = storage.source_scoped_path(spark, table_path(base, "waybill_changes"), "streams", "waybill_state",
                                     shape=",".join(WAYBILL_COLUMNS))
    return stream_waybill_state(spark, read_stream(spark, base, "waybill_changes"), out)
