"""Stored and incremental loads: reruns replace, restarts resume, increments equal full rebuilds."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from quaystone.plans import commerce
from quaystone.plans.logistics import loads
from quaystone.plans.logistics.base import read_logistics
from quaystone.plans.logistics.facts import logistics_waybill_history
from quaystone.plans.logistics.summaries import advance_to_date, logistics_dispatch_1d, logistics_dispatch_td, milestone_fact
from quaystone.sources.tables import read_stream, read_table
from quaystone.streaming import loads as streams


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_history_merge_equals_full_history_and_reruns_change_nothing(spark, small_dir):
    t = read_logistics(spark, small_dir)
    changes = t.waybill_changes.where(F.col("dt") <= "2025-01-20")
    out = _fresh()
    merged = _rows(loads.merge_history_daily(spark, changes, out))
    assert merged == _rows(logistics_waybill_history(changes))
    assert _rows(loads.merge_history_daily(spark, changes, out, rerun=["2025-01-10"])) == merged
    # A restart after the tenth day continues from the stored progress.
    restart = _fresh()
    loads.merge_history_daily(spark, changes.where(F.col("dt") <= "2025-01-10"), restart)
    assert _rows(loads.merge_history_daily(spark, changes, restart)) == merged


def test_rows_landing_on_a_merged_day_are_merged(spark, small_dir):
    changes = read_logistics(spark, small_dir).waybill_changes.where(F.col("dt") <= "2025-01-06")
    out = _fresh()
    late = (F.col("dt") == "2025-01-03") & (F.xxhash64("ts") % 2 == 0)
    loads.merge_history_daily(spark, changes.where(~late), out)
    assert _rows(loads.merge_history_daily(spark, changes, out)) == _rows(logistics_waybill_history(changes))


def test_serving_tables_return_their_rows_and_follow_a_new_folder(spark):
    from quaystone.plans import serving

    report = spark.createDataFrame([("2025-01-01", 1), ("2025-01-02", 2)], "dt string, n long")
    for rows in (report, report.where("n = 1")):
        status = serving.publish_all(spark, {"by_day": (rows, ["dt"]), "whole": (rows, ["dt"])}, "case", {"by_day": ["dt"]})
        assert {r.table_name: r.key_ok for r in status.collect()} == {"by_day": True, "whole": True}
        assert spark.table("serving_case_whole").count() == rows.count()
        assert spark.table("serving_case_by_day").count() == 2
    assert serving.declared_key(spark, "case", "by_day") == ["dt"]


def test_traffic_load_keeps_two_inputs_apart(spark, small_dir):
    full = read_table(spark, small_dir, "app_log")
    other = _fresh()
    full.where(F.col("dt") <= "2025-01-05").write.parquet(os.path.join(other, "app_log.parquet"))
    commerce.run_commerce_traffic_daily_load(spark, small_dir)
    few = commerce.run_commerce_traffic_daily_load(spark, other)
    assert few.count() == commerce.run_commerce_page_view(spark, other).count()


def test_dispatch_to_date_carried_day_by_day_equals_the_full_sum(spark, small_dir):
    t = read_logistics(spark, small_dir)
    daily = logistics_dispatch_1d(milestone_fact(t.waybill_changes, t.cargo_changes, "dispatched")).cache()
    days = sorted(r.dt for r in daily.select("dt").collect())
    running = daily.limit(0).select("order_count", "order_amount")
    for d in days[:5]:
        running = advance_to_date(running, daily.where(F.col("dt") == d))
    import datetime as dt
    full = logistics_dispatch_td(daily, dt.date.fromisoformat(days[4]))
    assert _rows(running) == _rows(full)


def test_traffic_day_rerun_replaces_only_that_day(spark, small_dir):
    app_log = read_table(spark, small_dir, "app_log")
    out = _fresh()
    first = _rows(commerce.load_traffic_days(spark, app_log, out))
    assert first == _rows(commerce.commerce_page_view(app_log))
    day = sorted(r.dt for r in app_log.select("dt").distinct().collect())[3]
    again = _rows(commerce.load_traffic_days(spark, app_log, out, days=[day]))
    assert again == first
    logins = commerce.read_logins(spark, out).where(F.col("dt") == day).drop("dt")
    assert _rows(logins) == _rows(commerce.commerce_user_login(app_log.where(F.col("dt") == day)))


def test_page_view_stream_equals_batch_and_restart_adds_nothing(spark, small_dir):
    out = _fresh()
    app_log = read_table(spark, small_dir, "app_log")
    batch = _rows(commerce.commerce_page_view(app_log))
    assert _rows(streams.stream_page_views(spark, read_stream(spark, small_dir, "app_log"), out)) == batch
    assert _rows(streams.stream_page_views(spark, read_stream(spark, small_dir, "app_log"), out)) == batch


def test_waybill_state_stream_over_many_batches_equals_latest(spark, small_dir):
    from quaystone.plans.logistics.facts import logistics_waybill_latest

    src = _fresh()
    changes = read_table(spark, small_dir, "waybill_changes")
    # Land the log as several files, newest days first, so rows arrive late and out of order.
    changes.repartition(5, "dt").sortWithinPartitions(F.col("dt").desc()).write.parquet(os.path.join(src, "waybill_changes.parquet"))
    out = _fresh()
    state = streams.stream_waybill_state(spark, read_stream(spark, src, "waybill_changes", files_per_batch=2), out)
    assert _rows(state) == _rows(logistics_waybill_latest(changes))


def test_many_small_landed_files_take_one_micro_batch(spark, small_dir):
    from quaystone.plans.logistics.facts import logistics_waybill_latest

    src, out = _fresh(), _fresh()
    changes = read_table(spark, small_dir, "waybill_changes")
    changes.repartition(12).write.parquet(os.path.join(src, "waybill_changes.parquet"))
    state = streams.stream_waybill_state(spark, read_stream(spark, src, "waybill_changes"), out)
    assert _rows(state) == _rows(logistics_waybill_latest(changes))
    assert len([f for f in os.listdir(f"{out}/changed") if f.startswith("batch_id=")]) == 1


def test_daily_chain_carries_to_date_and_reruns_replace(spark, small_dir):
    import datetime as dt

    from quaystone.plans.logistics.summaries import logistics_dispatch_td as full_td

    t = read_logistics(spark, small_dir)
    out = _fresh()
    first = _rows(loads.daily_load(spark, t, out, dt.date(2025, 3, 30)))
    second = _rows(loads.daily_load(spark, t, out, dt.date(2025, 3, 31)))
    assert [r[0] for r in first] == [r[0] for r in second]
    assert all(r[2] for r in second)
    carried = _rows(spark.read.parquet(f"{out}/dws/dispatch_td/dt=2025-03-31"))
    landed = t.waybill_changes.where(F.col("dt") <= "2025-03-31")
    cargo = t.cargo_changes.where(F.col("dt") <= "2025-03-31")
    expected = _rows(full_td(logistics_dispatch_1d(milestone_fact(landed, cargo, "dispatched")), dt.date(2025, 3, 31)))
    assert carried == expected
    assert _rows(loads.daily_load(spark, t, out, dt.date(2025, 3, 31))) == second


def test_dispatch_total_follows_late_rows_that_move_and_correct_dates(spark):
    # Made-up daily rows as they stand after two landing days.
    schema = "dt string, order_count long, order_amount decimal(16,2)"
    out = _fresh()
    stored = {"2025-01-02": [("2025-01-01", 5, D(50)), ("2025-01-02", 2, D(20))],
              "2025-01-04": [("2025-01-01", 4, D(40)), ("2025-01-02", 3, D("31.50")), ("2025-01-04", 1, D(7)),
                             ("2025-01-05", 9, D(90))]}
    for day, rows in stored.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/dws/dispatch_1d/dt={day}")
        loads.carry_dispatch_total(spark, out, day)
    loads.carry_dispatch_total(spark, out, "2025-01-04")  # again
    assert _rows(spark.read.parquet(f"{out}/dws/dispatch_td/dt=2025-01-04")) == [(8, D("78.50"))]
    changed = spark.read.parquet(f"{out}/dws/dispatch_1d_changes/loaded=2025-01-04")
    assert _rows(changed) == [("2025-01-01", -1, D(-10)), ("2025-01-02", 1, D("11.50")), ("2025-01-04", 1, D(7))]
