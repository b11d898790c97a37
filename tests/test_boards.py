"""Shop boards on hand-written rows: order of steps, missing users, days outside the window and empty tables."""

from __future__ import annotations

from decimal import Decimal as D

from quaystone.plans import boards

VIEWS = "user_id string, page_id string, date_id string"
ORDERS = "user_id long, create_time string"
PAYMENTS = "user_id long, payment_status string, callback_time string"


def _funnel(spark, views, orders, payments):
    rows = boards.commerce_conversion_funnel(spark.createDataFrame(views, VIEWS), spark.createDataFrame(orders, ORDERS),
                                             spark.createDataFrame(payments, PAYMENTS)).collect()
    return {(r.recent_days, r.stage): (r.user_count, r.step_rate) for r in rows}


def test_a_user_counts_only_after_every_earlier_stage(spark):
    views = [("1", "item_detail", "2025-03-31"), ("1", "cart", "2025-03-28"), ("2", "cart", "2025-03-31"),
             ("3", "home", "2025-04-01"), (None, "cart", "2025-03-31"), ("4", "home", None)]
    found = _funnel(spark, views, [(1, "2025-03-30 10:00:00"), (2, "2025-03-31 10:00:00"), (None, None)],
                    [(1, "1602", "2025-03-30 10:05:00"), (1, "1601", None)])
    assert len(found) == 15
    assert [found[1, s] for s in boards.FUNNEL_STAGES] == [(2, None), (1, D("50.00")), (0, D("0.00")), (0, None), (0, None)]
    assert [found[7, s][0] for s in boards.FUNNEL_STAGES] == [2, 1, 1, 1, 1]


def test_an_empty_funnel_keeps_its_rows(spark):
    assert set(_funnel(spark, [], [], []).values()) == {(0, None)}


def test_retention_counts_users_once_a_day_and_stops_at_the_last_date(spark):
    views = [("1", "register", "2025-03-28"), ("1", "register", "2025-03-29"), ("1", "home", "2025-03-29"),
             ("2", "register", "2025-03-28"), ("2", "home", "2025-03-31"), ("3", "home", "2025-03-29"),
             ("4", "register", "2025-03-31")]
    rows = boards.commerce_user_retention(spark.createDataFrame(views, VIEWS)).orderBy("day_no").collect()
    assert [tuple(r) for r in rows] == [("2025-03-28", 1, 2, 1, D("50.00")), ("2025-03-28", 2, 2, 0, D("0.00")),
                                        ("2025-03-28", 3, 2, 1, D("50.00"))]
