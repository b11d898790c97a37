"""Appends landed rows to a stored fact, each of them once.

A load that appends what landed doubles it when it runs again, and loses rows that land late for a day it has done.
Here each run is a batch with a receipt that says what each landing day held.  A later run reads only the days that
look different, and appends only the rows that are not stored yet.

Under one folder lie ``rows/batch=N``, by landing day, and ``receipts/batch=N``, written last.  Readers only see batches
with a receipt, so a batch that was stopped half-way never shows; the next run takes its number and replaces it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _receipts(spark: SparkSession, out: str) -> list:
    try:
        return spark.read.parquet(f"{out}/receipts").orderBy("batch").collect()  # one per day and batch that changed it
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _stored(spark: SparkSession, out: str, batches: set[int], schema: T.StructType) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], schema)
    paths = [f"{out}/rows/batch={b}" for b in sorted(batches)]
    kind = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
    return spark.read.schema(kind).option("basePath", f"{out}/rows").parquet(*paths).select(*schema.names)


def _write_receipt(spark: SparkSession, out: str, batch: int, days: dict[str, tuple]) -> None:
    rows = [(day, *mark) for day, mark in days.items()]
    spark.createDataFrame(rows, "dt string, n long, mark decimal(38,0)").coalesce(1).write.mode("overwrite").parquet(
        f"{out}/receipts/batch={batch}")


def append_once(landed: DataFrame, out: str) -> DataFrame:
    """Appends the rows of ``landed`` that ``out`` lacks and returns all stored rows.

    ``landed`` has a landing day ``dt`` (text); rows without one are left out.  Rows that are equal in all columns are
    copies of one row.  Nothing stored is changed: a corrected row is a new row, and one that is gone stays stored.
    """
    spark = landed.sparkSession
    landed = landed.where("dt is not null")
    mark = F.sum(F.xxhash64(*landed.columns).cast("decimal(38,0)"))
    found = {r["dt"]: (r["n"], r["mark"]) for r in landed.groupBy("dt").agg(
        F.count("*").alias("n"), mark.alias("mark")).collect()}
    receipts = _receipts(spark, out)
    known = {r["dt"]: (r["n"], r["mark"]) for r in receipts}
    batches = {r["batch"] for r in receipts}
    changed = {day: now for day, now in found.items() if known.get(day) != now}
    if changed:
        new = landed.where(F.col("dt").isin(list(changed))).distinct()
        again = [day for day in changed if day in known]
        if again:
            new = new.subtract(_stored(spark, out, batches, landed.schema).where(F.col("dt").isin(again)))
        batch = max(batches, default=0) + 1
        new.hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").parquet(f"{out}/rows/batch={batch}")
        _write_receipt(spark, out, batch, changed)
        batches.add(batch)
    return _stored(spark, out, batches, landed.schema)
