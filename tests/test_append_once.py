"""Appending landed rows: reruns, late rows, copies and a run that stops half-way."""

from __future__ import annotations

from collections import Counter

import pytest

from quaystone.operators import append_once as module
from quaystone.operators.append_once import append_once
from quaystone.plans.interactions import landed_coupon_uses, run_commerce_interaction_daily_load
from quaystone.plans.shop import read_snapshot

SCHEMA = "id long, v string, dt string"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_every_landed_row_is_stored_once(spark, tmp_path):
    out = str(tmp_path / "fact")

    def land(rows):
        return _rows(append_once(spark.createDataFrame(rows, SCHEMA), out))

    first = [(1, "a", "2025-01-01"), (1, "a", "2025-01-01"), (2, None, "2025-01-01"), (3, "c", None)]
    assert land(first) == Counter({(1, "a", "2025-01-01"): 1, (2, None, "2025-01-01"): 1})
    assert land(first) == land(first[:3])
    late = [*first, (4, "late", "2025-01-01"), (5, "e", "2025-01-02")]
    assert land(late) == Counter(set(late) - {(3, "c", None)})
    # The feed may hold only its newest days; earlier ones stay stored.
    assert land([(6, "f", "2025-01-03")]) == Counter((set(late) - {(3, "c", None)}) | {(6, "f", "2025-01-03")})


def test_nothing_landed(spark, tmp_path):
    assert append_once(spark.createDataFrame([], SCHEMA), str(tmp_path / "none")).count() == 0


def test_a_stopped_run_leaves_nothing_behind(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "stopped")
    day_1 = [(1, "a", "2025-01-01")]
    append_once(spark.createDataFrame(day_1, SCHEMA), out)

    def stop(*_):
        raise RuntimeError("stopped before the receipt")

    both = spark.createDataFrame([*day_1, (2, "b", "2025-01-02")], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(module, "_write_receipt", stop)
        append_once(both, out)
    assert _rows(append_once(spark.createDataFrame(day_1, SCHEMA), out)) == Counter(day_1)
    assert _rows(append_once(both, out)) == Counter([*day_1, (2, "b", "2025-01-02")])


def test_coupon_uses_equal_those_of_the_feed(spark, small_dir):
    feed = landed_coupon_uses(*(read_snapshot(spark, small_dir, t) for t in ("order_detail_coupon", "order_detail")))
    for _ in range(2):
        assert _rows(run_commerce_interaction_daily_load(spark, small_dir)) == _rows(feed)
