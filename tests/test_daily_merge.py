"""Stored results follow landed rows: each day's state, late rows, reruns, stops and full copies."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from quaystone.plans import shop
from quaystone.plans.logistics.facts import logistics_waybill_history
from quaystone.plans.logistics.loads import merge_history_daily
from quaystone.sources.tables import read_table


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _flow(landed):
    """The flow of all landed rows at once."""
    return shop.flow_of_landed_rows(landed.distinct().withColumn("as_of", F.lit("all"))).drop("key", "as_of")


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    return shop.landed_trade_rows(read_table(spark, small_dir, shop.FEED)).where("dt <= '2025-01-12'").cache()


def test_the_flow_after_each_day_is_that_of_the_rows_landed_so_far(spark, landed):
    load = shop.trade_flow_load(spark, _fresh(), days_per_run=5)
    assert _rows(load.merge(landed)) == _rows(_flow(landed))
    for day in ("2025-01-01", "2025-01-05", "2025-01-09"):
        assert _rows(load.after(day)) == _rows(_flow(landed.where(F.col("dt") <= day)))


def test_late_rows_reruns_and_any_order_of_days_end_in_the_same_flow(spark, landed):
    expected = _rows(_flow(landed))
    load = shop.trade_flow_load(spark, _fresh())
    load.runs_between_full = 2
    late = (F.col("dt") == "2025-01-03") & (F.xxhash64("key") % 2 == 0)
    load.merge(landed.where("dt > '2025-01-06'"))  # payments and completions that land before their orders
    load.merge(landed.where(~late))
    assert _rows(load.merge(landed)) == expected
    assert _rows(load.merge(landed, again=["2025-01-04", "2025-01-05"])) == expected
    assert _rows(load.merge(landed)) == expected
    assert _rows(load.after("2025-01-08")) == _rows(_flow(landed.where("dt <= '2025-01-08'")))


@pytest.mark.parametrize("step", ["rows", "results", "receipts"])
def test_a_stopped_run_leaves_nothing_behind(spark, landed, step, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    out, write = _fresh(), DataFrameWriter.parquet
    shop.trade_flow_load(spark, out).merge(landed.where("dt <= '2025-01-06'"))

    def stop(self, path, *args, **kwargs):
        if f"{step}/run=2" in path:
            raise InterruptedError
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(InterruptedError):
        shop.trade_flow_load(spark, out).merge(landed)
    monkeypatch.undo()
    assert _rows(shop.trade_flow_load(spark, out).merge(landed)) == _rows(_flow(landed))


def test_without_rows_the_flow_is_empty(spark, landed):
    empty = shop.trade_flow_load(spark, _fresh()).merge(landed.limit(0))
    assert empty.count() == 0 and empty.columns[:2] == ["id", "user_id"]


def test_a_run_reads_only_the_key_ranges_it_touches(spark, small_dir):
    changes = read_table(spark, small_dir, "waybill_changes").where("dt <= '2025-01-05'").withColumn(
        "key", F.coalesce("after.id", "before.id"))
    from quaystone.plans.logistics.loads import history_load

    load = history_load(spark, _fresh())
    load.range_size = 10
    load.merge(changes.where("dt < '2025-01-05'"))
    key = changes.where("dt = '2025-01-05'").agg(F.min("key")).first()[0]
    plans = []
    rebuild = load.rebuild
    load.rebuild = lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or rebuild(rows)
    load.merge(changes.where((F.col("dt") < "2025-01-05") | (F.col("key") == key)))
    filters = re.findall(r"PartitionFilters: \[[^]]*\]", plans[0])
    assert any(re.search(rf"key_range#\d+L? = {key // 10}\)", f) for f in filters), filters


def test_no_task_rebuilds_many_more_rows_than_asked_for(spark, small_dir):
    from quaystone.plans.logistics.loads import history_load

    changes = read_table(spark, small_dir, "waybill_changes").where("dt <= '2025-01-20'").withColumn(
        "key", F.coalesce("after.id", "before.id"))
    load, sizes = history_load(spark, _fresh()), []
    load.rows_per_task = 20
    rebuild = load.rebuild
    load.rebuild = lambda rows: sizes.extend(
        r["count"] for r in rows.drop("as_of").distinct().groupBy(F.spark_partition_id()).count().collect()) or rebuild(rows)
    load.merge(changes)
    assert sum(sizes) == changes.distinct().count() and max(sizes) <= 100


def test_history_of_deleted_and_replayed_waybills_equals_a_full_build(spark, small_dir):
    changes = read_table(spark, small_dir, "waybill_changes").where("dt <= '2025-01-20'")
    merged = merge_history_daily(spark, changes.union(changes.where("op = 'd'")), _fresh())
    assert _rows(merged) == _rows(logistics_waybill_history(changes))


def test_histories_are_rebuilt_without_another_shuffle(spark, small_dir):
    from quaystone.plans.logistics.loads import history_load

    changes = read_table(spark, small_dir, "waybill_changes").where("dt <= '2025-01-05'").withColumn(
        "key", F.coalesce("after.id", "before.id"))
    load, plans = history_load(spark, _fresh()), []
    load.rows_per_task = 20
    rebuild = load.rebuild

    def planned(rows):
        histories = rebuild(rows)
        plans.append(histories._jdf.queryExecution().executedPlan().toString())
        return histories

    load.rebuild = planned
    load.merge(changes)
    assert plans[0].count("Exchange ") == 1, plans[0]


def test_odd_changes_in_a_merged_history(spark):
    image = "struct<id:bigint,status:string,update_time:string>"
    day = 86_400_000
    rows = [  # made up for the test
        ("c", (1, "placed", "08:00"), None, day, "2025-01-01"),
        ("c", (1, "placed", "08:00"), None, day, "2025-01-01"),  # repeated
        ("u", (1, "paid", None), (1, "placed", "08:00"), day, "2025-01-03"),  # landed late, without a time
        ("u", (1, None, "09:00"), None, 3 * day, "2025-01-02"),
        ("d", None, (2, "placed", "08:00"), day, "2025-01-01"),  # nothing to close
        ("c", (3, "placed", "08:00"), None, None, "2025-01-02"),  # no time of change
        ("u", (None, "lost", "08:00"), (4, "placed", "07:00"), day, "2025-01-02"),  # the key is in the old image only
        ("c", (None, "lost", "08:00"), None, day, "2025-01-02"),  # no key
        ("c", None, None, day, "2025-01-02"),
    ]
    changes = spark.createDataFrame(rows, f"op string, after {image}, before {image}, ts bigint, dt string").withColumn(
        "key", F.coalesce("after.id", "before.id"))
    from quaystone.plans.logistics.loads import history_load

    load = history_load(spark, _fresh())
    load.merge(changes.where("dt = '2025-01-02'"))
    assert _rows(load.merge(changes)) == [
        (1, "placed", "08:00", "1970-01-02", "1970-01-03"), (1, None, "09:00", "1970-01-04", "9999-12-31"),
        (3, "placed", "08:00", None, "9999-12-31"), (None, "lost", "08:00", "1970-01-02", "9999-12-31")]
