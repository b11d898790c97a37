"""Merges landed rows into a stored result, reading only what new rows touch.

The result of a key (an order, a waybill) follows from all rows of that key, so a
late row changes the results of its key from its landing day on and nothing else.
Each run takes the days that hold new rows, fetches the earlier rows of the keys
they touch, and stores the result of each touched key as of each of those days.
Many days, as in a first load, take one run.

Everything lies under one folder, in a subfolder for each run:

* ``rows``: the rows that were new, by range of their key.  Keys that are given out
  in order lie in few ranges at a time, and a run reads only those.
* ``results``: the results of the touched keys as of each landing day.
* ``full_rows`` and ``full_results``: everything up to that run in one place, written
  every few runs so that readers never open many small ones.
* ``receipts``: how many rows each merged day held, written last.  A run without
  one was stopped; the next run takes its number and overwrites what it left.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class DailyMerge:
    """A stored result that follows a table of landed rows.

    The landed table has ``key`` (a whole number; rows without one are left out), ``dt`` (landing day, text) and any
    other columns; rows that are equal in all columns count once.  ``rebuild`` gets rows with another column,
    ``as_of``, and returns the results of each ``key`` and ``as_of`` from the rows that share both.

    Rows are dealt out by key to so many tasks that each gets about ``rows_per_task`` landed ones, which bounds the
    memory of a task whatever the table's size.
    """

    def __init__(self, spark: SparkSession, out: str, rebuild: Callable[[DataFrame], DataFrame],
                 range_size: int = 1_000_000, days_per_run: int = 100, runs_between_full: int = 10,
                 rows_per_task: int = 50_000):
        self.spark, self.out, self.rebuild = spark, out, rebuild
        self.range_size, self.days_per_run, self.runs_between_full = range_size, days_per_run, runs_between_full
        self.rows_per_task, self.tasks = rows_per_task, 1

    def _deal_out(self, landed_rows: int) -> None:
        self.tasks = max(1, -(-landed_rows // self.rows_per_task))

    def _read(self, kind: str, runs: Collection[int]) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (
            self.spark.read.parquet(f"{self.out}/{kind}/run={r}").withColumn("run", F.lit(r)) for r in runs))

    def _receipts(self) -> list:
        try:
            return self.spark.read.parquet(f"{self.out}/receipts").orderBy("run").collect()  # one per day and run
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _stored(self, kind: str, upto: int) -> DataFrame | None:
        """All rows or results of the runs up to ``upto``; where there is a full copy, results that it replaces are left out."""
        full = upto - upto % self.runs_between_full
        parts = [self._read(kind, range(full + 1, upto + 1))] if upto > full else []
        if full:
            parts.append(self._read(f"full_{kind}", [full]))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None

    def merge(self, landed: DataFrame, again: Collection[str] = ()) -> DataFrame:
        """Merges all days with rows that have not been merged, and those in ``again``; returns the current result."""
        landed = landed.where("key is not null")
        found = {r["dt"]: r["count"] for r in landed.groupBy("dt").count().collect()}
        self._deal_out(sum(found.values()))
        receipts = self._receipts()
        merged = {r["day"]: r["n"] for r in receipts}
        run = max((r["run"] for r in receipts), default=0)
        days = sorted(d for d, n in found.items() if merged.get(d) != n or d in again)
        for start in range(0, len(days), self.days_per_run):
            run += 1
            some = days[start:start + self.days_per_run]
            self._merge_days(landed, some, [d for d in some if d in merged], again, run)
            if run % self.runs_between_full == 0:
                self._write_full(run)
            self.spark.createDataFrame([(d, found[d]) for d in some], "day string, n long").coalesce(1).write.mode(
                "overwrite").parquet(f"{self.out}/receipts/run={run}")
        return self.current(run, landed)

    def _merge_days(self, landed: DataFrame, days: list[str], known: list[str], again: Collection[str], run: int) -> None:
        arriving, stored = landed.where(F.col("dt").isin(days)), self._stored("rows", run - 1)
        # In order of keys, so that a task writes to few ranges.
        new = arriving.repartitionByRange(self.tasks, "key").distinct()
        if known:
            new = arriving.subtract(stored.where(F.col("dt").isin(known)).select(*landed.columns))
        in_range = F.floor(F.col("key") / self.range_size).cast("long")
        (new.withColumn("key_range", in_range).write.mode("overwrite").partitionBy("key_range")
         .option("maxRecordsPerFile", 5_000_000).parquet(f"{self.out}/rows/run={run}"))
        new = self.spark.read.schema(
            landed.withColumn("key_range", in_range).schema).parquet(f"{self.out}/rows/run={run}")
        repeated = [d for d in days if d in again]
        rows = new.withColumn("touches", F.lit(True))
        if stored is not None:
            touched = new.select("key", "key_range")
            if repeated:
                touched = touched.union(arriving.where(F.col("dt").isin(repeated)).select("key", in_range))
            ranges = [r[0] for r in touched.select("key_range").distinct().collect()]
            earlier = stored.where(F.col("key_range").isin(ranges)).select(*new.columns)
            rows = rows.unionByName(earlier.join(touched.select("key").distinct(), "key", "left_semi").withColumn(
                "touches", F.col("dt").isin(repeated) if repeated else F.lit(False)))
        rows = rows.drop("key_range")
        first_touched, landing_days = F.min(F.when(F.col("touches"), F.col("dt"))), F.collect_set("dt")
        # A row without a result says that the key was touched, for keys that have no result any more, or not yet.
        as_of = rows.groupBy("key").agg(first_touched.alias("since"), landing_days.alias("landing_days")).select(
            "key", F.explode(F.filter("landing_days", lambda day: day >= F.col("since"))).alias("as_of"))
        # Each row counts for the landing days of its key from its own on, as far as new rows change their results.
        along = Window.partitionBy("key")
        rows = rows.repartition(self.tasks, "key").select(
            "*", first_touched.over(along).alias("since"), landing_days.over(along).alias("landing_days"))
        first = F.greatest("dt", "since")
        rows = rows.withColumn("as_of", F.explode(F.filter("landing_days", lambda day: day >= first))).drop(
            "touches", "since", "landing_days")
        results = self.rebuild(rows).withColumn("is_result", F.lit(True)).unionByName(as_of, allowMissingColumns=True)
        results.write.mode("overwrite").parquet(f"{self.out}/results/run={run}")

    def _write_full(self, run: int) -> None:
        before = run - 1
        full = before - before % self.runs_between_full
        for kind in ("rows", "results"):
            parts = self._read(kind, range(full + 1, run + 1))
            if full:
                parts = parts.unionByName(self._read(f"full_{kind}", [full]), allowMissingColumns=True)
            if kind == "rows":
                parts.drop("run").hint("rebalance", "key_range").write.mode("overwrite").partitionBy("key_range").parquet(
                    f"{self.out}/full_rows/run={run}")
            else:
                self._newest(parts).drop("run", "day").write.mode("overwrite").parquet(f"{self.out}/full_results/run={run}")

    def _newest(self, results: DataFrame) -> DataFrame:
        """The results of each key as of the newest day that touched it, from the newest run that merged that day."""
        last = F.max(F.struct("as_of", "run")).over(Window.partitionBy("key"))
        return results.repartition(self.tasks, "key").withColumn("last", last).where(
            "as_of = last.as_of and run = last.run").drop("last")

    def _results(self, rows: DataFrame) -> DataFrame:
        # ``day`` is in results that were stored in a folder for each day.
        return self._newest(rows).where("is_result").drop("key", "as_of", "run", "day", "is_result")

    def current(self, run: int, landed: DataFrame) -> DataFrame:
        """The result after ``run``, with the columns of ``rebuild`` but for ``key`` and ``as_of``."""
        stored = self._stored("results", run)
        if stored is None:
            return self.rebuild(landed.withColumn("as_of", F.col("dt")).limit(0)).drop("key", "as_of")
        return self._results(stored)

    def after(self, day: str) -> DataFrame:
        """The result after landing day ``day``, with all rows that have landed for that day and earlier ones since."""
        receipts = self._receipts()
        self._deal_out(sum(r["n"] for r in receipts))
        runs = sorted({r["run"] for r in receipts})
        return self._results(self._read("results", runs).where(F.col("as_of") <= day))
