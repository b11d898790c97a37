"""Page analytics jobs against their DuckDB statements and hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from comparison import assert_same_bag

from quaystone.plans import pages
from quaystone.plans import sql as oracle

PAGE_JOBS = [
    ("page_dim_page", pages.run_page_dim_page),
    ("page_visit_detail", pages.run_page_visit_detail),
    ("page_click_detail", pages.run_page_click_detail),
    ("page_visit_summary", pages.run_page_visit_summary),
    ("page_click_summary", pages.run_page_click_summary),
    ("page_trend_summary", pages.run_page_trend_summary),
    ("page_analysis_board", pages.run_page_analysis_board),
]


@pytest.mark.parametrize("name,job", PAGE_JOBS, ids=[n for n, _ in PAGE_JOBS])
def test_page_jobs_match_sql(spark, small_dir, name, job):
    assert_same_bag(job(spark, small_dir), small_dir, oracle.statement(name))


def _log(spark, rows):
    schema = ("log_time timestamp_ntz, page_id int, log_id bigint, user_id bigint, page_type string, "
              "click_section string, click_count int, guide_pay_amount decimal(10,2), stay_duration int")
    return spark.createDataFrame(rows, schema)


def test_top_section_is_largest_row_and_ties_go_to_greatest_name(spark):
    t = dt.datetime(2025, 1, 1, 10, 0, 0)
    log = _log(spark, [
        (t, 1, 1, 7, None, "a", 5, Decimal("1.00"), 3),
        (t, 1, 2, 7, None, "a", 5, None, 3),
        (t, 1, 3, 8, None, "b", 6, None, 3),
        (t, 1, 4, 8, None, "c", 6, None, 3),
        (t, 1, 5, None, None, None, 50, None, 3),
        (t, 2, 6, 1, None, None, 2, None, 3),
    ])
    out = {r.page_id: r for r in pages.page_click_summary(pages.page_click_detail(log)).collect()}
    assert out[1].top_click_section == "c"
    assert out[1].total_click == 72
    assert out[1].click_users == 2
    assert out[1].total_guide_pay == Decimal("1.00")
    assert out[2].top_click_section is None
    assert out[2].total_guide_pay is None


def test_trend_spans_thirty_days_and_rates_round_half_up(spark):
    info = spark.createDataFrame([(1, "Home", "landing", None)], "page_id int, page_name string, page_type string, page_url string")
    rows = []
    for offset in (0, 1, 30, 31):
        t = dt.datetime(2025, 1, 1, 9, 0, 0) + dt.timedelta(days=offset)
        rows.append((t, 1, offset, 100 + offset, None, "s", 1, None, 30))
    # 3 clicks over 8 views on 2025-02-05: 37.5 rounds half up to 37.50
    t = dt.datetime(2025, 2, 5, 9, 0, 0)
    for i in range(8):
        rows.append((t, 1, 1000 + i, 1, None, "s" if i < 3 else None, 1 if i < 3 else 0, None, 30))
    log = _log(spark, rows)
    visits = pages.page_visit_summary(pages.page_visit_detail(log, info))
    clicks = pages.page_click_summary(pages.page_click_detail(log))
    board = {r.stat_date: r for r in pages.page_analysis_board(visits, clicks, info).collect()}
    assert board[dt.date(2025, 1, 31)].last_30d_uv_trend == "2025-01-02:1,2025-01-31:1"
    assert board[dt.date(2025, 2, 1)].last_30d_uv_trend == "2025-01-31:1,2025-02-01:1"
    assert board[dt.date(2025, 2, 5)].click_rate == Decimal("37.50")
    assert board[dt.date(2025, 2, 5)].pv == 8
