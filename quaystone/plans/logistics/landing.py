"""Landing of raw change lines: typed changes by landing day, with broken lines kept apart and their reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystone.operators.changes import DELETE_OP, INSERT_OPS
from quaystone.sources import storage


def parse_change_lines(lines: DataFrame, image: str) -> DataFrame:
    """``op``, ``after``, ``before``, ``ts`` and ``dt`` of each line, or the ``broken_line`` and a ``reason``.

    ``lines`` has ``line`` (JSON text) and ``dt`` (landing day).  ``image`` is the type of a row image, as in
    ``struct<id: bigint, phone: string>``.  Every line gives one row, so good and broken ones add up to the input.
    Fields that the type doesn't name are ignored; a field of another type breaks its line, so that no value is lost
    unseen.
    """
    kind = f"struct<op: string, after: {image}, before: {image}, ts: bigint, _unread: string>"
    read = lines.select("line", "dt", F.from_json("line", kind, {"columnNameOfCorruptRecord": "_unread"}).alias("change"))
    op, after, before = (F.col(f"change.{c}") for c in ("op", "after", "before"))
    reason = (F.when(F.coalesce(F.trim("line"), F.lit("")) == "", "empty line")
              .when(F.get_json_object("line", "$").isNull(), "not JSON")
              .when(F.col("change").isNull() | F.col("change._unread").isNotNull(), "field of another type")
              .when(op.isNull() | ~op.isin(*INSERT_OPS, DELETE_OP), "unknown operation")
              .when(F.col("change.ts").isNull(), "no time")
              .when(F.when(op == DELETE_OP, before).otherwise(after).isNull(), "no row image"))
    good = F.col("reason").isNull()
    return read.withColumn("reason", reason).select(
        *[F.when(good, F.col(f"change.{c}")).alias(c) for c in ("op", "after", "before", "ts")],
        F.when(~good, F.col("line")).alias("broken_line"), "reason", "dt")


def land_change_lines(lines: DataFrame, image: str, out: str) -> DataFrame:
    """Stores the parsed lines by landing day and returns all that is stored.

    A day that lands again replaces what it had, its broken lines too; other days stay.
    """
    storage.replace_table(parse_change_lines(lines, image), out, ["dt"])
    stored = lines.sparkSession.read.parquet(out)
    return stored.withColumn("dt", F.col("dt").cast("string"))
