"""Change-log operators on hand-built logs: replays, late rows, same-day changes and deletes."""

from __future__ import annotations

import datetime as dt

from quaystone.operators import changes
from quaystone.plans.logistics.facts import logistics_status_transitions

SCHEMA = ("op string, after struct<id:bigint,status:string,update_time:string,create_time:string>, "
          "before struct<id:bigint,status:string,update_time:string,create_time:string>, ts bigint, dt string")


def _ms(day: int, hour: int) -> int:
    # Epoch milliseconds of 2025-01-<day> <hour>:00 in GMT+8.
    t = dt.datetime(2025, 1, day, hour) - dt.timedelta(hours=8)
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def _img(i, status, hour, day=1):
    return (i, status, f"2025-01-{day:02d} {hour:02d}:00:00", "2025-01-01 08:00:00")


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_state_ignores_replays_and_late_rows(spark):
    rows = [
        ("c", _img(1, "60010", 8), None, _ms(1, 8), "2025-01-01"),
        ("u", _img(1, "60020", 9), _img(1, "60010", 8), _ms(1, 9), "2025-01-03"),  # landed late
        ("u", _img(1, "60020", 9), _img(1, "60010", 8), _ms(1, 9), "2025-01-03"),  # exact replay
        ("c", _img(2, "60010", 8), None, _ms(1, 8), "2025-01-01"),
        ("d", None, _img(2, "60010", 8), _ms(2, 8), "2025-01-02"),
    ]
    out = changes.latest_state(_log(spark, rows)).collect()
    assert [(r.id, r.status) for r in out] == [(1, "60020")]


def test_first_reach_uses_create_time_for_placing(spark):
    rows = [
        ("c", _img(1, "60010", 8), None, _ms(1, 8), "2025-01-01"),
        ("u", _img(1, "60010", 9), _img(1, "60010", 8), _ms(1, 9), "2025-01-01"),
        ("u", _img(1, "60020", 10), _img(1, "60010", 9), _ms(1, 10), "2025-01-01"),
        ("u", _img(1, "60020", 11), _img(1, "60020", 10), _ms(1, 11), "2025-01-01"),
    ]
    out = {r.status: r for r in logistics_status_transitions(_log(spark, rows)).collect()}
    assert set(out) == {"60010", "60020"}
    assert out["60010"].reached_time == "2025-01-01 08:00:00"
    assert out["60020"].reached_time == "2025-01-01 10:00:00"


def test_history_versions_per_day_and_delete_closes(spark):
    rows = [
        ("c", _img(1, "60010", 8, 1), None, _ms(1, 8), "2025-01-01"),
        ("u", _img(1, "60020", 9, 1), _img(1, "60010", 8, 1), _ms(1, 9), "2025-01-01"),
        ("u", _img(1, "60030", 9, 3), _img(1, "60020", 9, 1), _ms(3, 9), "2025-01-03"),
        ("d", None, _img(1, "60030", 9, 3), _ms(6, 9), "2025-01-06"),
        ("c", _img(2, "60010", 8, 2), None, _ms(2, 8), "2025-01-02"),
        ("d", None, _img(2, "60010", 8, 2), _ms(2, 9), "2025-01-02"),
    ]
    hist = sorted((r.id, r.status, r.start_date, r.end_date)
                  for r in changes.versioned_history(_log(spark, rows)).select(
                      "id", "status", "start_date", "end_date").collect())
    assert hist == [
        (1, "60020", "2025-01-01", "2025-01-02"),
        (1, "60030", "2025-01-03", "2025-01-05"),
        (2, "60010", "2025-01-02", "2025-01-02"),
    ]
