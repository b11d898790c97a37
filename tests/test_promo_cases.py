"""Promotion rules on hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quaystone.plans.promo import dashboard, reports
from quaystone.plans.promo.base import distinct_sends, distinct_uses

SEND = ("send_id string, activity_id string, product_id string, sku_id string, customer_service_id string, "
        "consumer_id string, actual_promo_amount int, valid_duration int, send_time string, remark string")
USE = "use_id string, send_id string, order_id string, pay_time string, pay_amount decimal(10,2), purchase_count int"
AGENT = "customer_service_id string, cs_name string, shop_id string"


def _frames(spark):
    # Made-up sends and uses for the test, with a repeated row, a junk time, a NULL duration and an unknown send.
    sends = spark.createDataFrame([
        ("S1", "A1", "P1", None, "C1", "U1", 100, 2, "2025-03-30 10:00:00", None),
        ("S1", "A1", "P1", None, "C1", "U1", 100, 2, "2025-03-30 10:00:00", None),
        ("S2", "A1", "P1", "K1", "C1", "U2", None, None, "2025-03-31 09:00:00", None),
        ("S3", "A2", "P2", None, "CX", "U2", 6000, 48, "2025/03/31 09:00:00", None),
    ], SEND)
    uses = spark.createDataFrame([
        ("X1", "S1", "O1", "2025-03-30 11:00:00", Decimal("10.00"), 1),
        ("X2", "S1", "O2", "2025-03-30 13:00:00", Decimal("5.00"), 1),
        ("X3", "S2", "O3", "2025-03-31 10:00:00", None, 1),
        ("X4", "S9", "O4", "2025-03-31 10:00:00", Decimal("7.00"), 1),
        ("X5", "S3", "O5", "2025-03-29 10:00:00", Decimal("1.00"), 2),
    ], USE)
    agents = spark.createDataFrame([("C1", "Ann", "SHOP_tmall_1"), ("C2", "Bo", "SHOP_taobao_2")], AGENT)
    return distinct_sends(sends), distinct_uses(uses), agents


def test_shop_days_count_unknown_sends_in_a_null_shop_and_rates_may_pass_100(spark):
    sends, uses, agents = _frames(spark)
    rows = {(r.stat_date, r.shop_id): r for r in reports.promo_shop_daily(sends, uses, agents).collect()}
    d30, d31 = dt.date(2025, 3, 30), dt.date(2025, 3, 31)
    assert (rows[(d30, "SHOP_tmall_1")].total_send_count, rows[(d30, "SHOP_tmall_1")].total_use_count) == (1, 2)
    assert rows[(d30, "SHOP_tmall_1")].use_rate == Decimal("200.00")
    assert rows[(d30, "SHOP_tmall_1")].valid_use_count == 1
    assert rows[(d31, None)].total_use_count == 1 and rows[(d31, None)].use_rate == Decimal("0.00")
    assert (d31, "SHOP_tmall_1") in rows and all(k[0] is not None for k in rows)


def test_null_sku_is_its_own_group_and_overview_counts_all_uses(spark):
    sends, uses, _ = _frames(spark)
    products = spark.createDataFrame([("P1", "Tea", Decimal("9.90"), "SHOP_tmall_1", "在售")],
                                     "product_id string, product_name string, price decimal(10,2), shop_id string, status string")
    groups = {(r.product_id, r.sku_id): r for r in reports.promo_product_summary(sends, uses, products).collect()}
    assert groups[("P1", None)].total_send_count == 1 and groups[("P1", None)].total_use_count == 2
    assert groups[("P1", "K1")].total_use_count == 1
    over = dashboard.promo_overview(sends, uses).first()
    assert (over.total_send_count, over.total_pay_count) == (3, 5)
    assert over.total_promo_amount == 6100 and over.total_pay_amount == Decimal("23.00")
    assert abs(over.conversion_rate - 5 / 3) < 1e-12


def _overview(sends, uses, agents):
    rows = reports.promo_period_overview(sends, uses, agents, reports.promo_rfm_quantile(sends, uses)).collect()
    return sorted((r.user_level, r.period, r.send_count, r.use_count, r.valid_use_count, r.use_rate) for r in rows)


def test_period_overview_of_unknown_sends_consumers_and_times(spark):
    sends, uses, agents = _frames(spark)
    # Made up for the test: a send without a consumer, and a use of an unknown send on the latest date of all.
    sends = sends.unionByName(distinct_sends(spark.createDataFrame(
        [("S4", "A1", "P1", None, "C1", None, 100, 5, "2025-03-29 10:00:00", None)], SEND)))
    uses = uses.unionByName(distinct_uses(spark.createDataFrame(
        [("X6", "S4", "O6", "2025-03-29 12:00:00", None, 1), ("X7", "S8", "O7", "2025-04-02 12:00:00", None, 1),
         ("X8", "S1", "O8", "no time", None, 1)], USE)))
    assert _overview(sends, uses, agents) == [
        ("整体", 1, 0, 1, 0, Decimal("0.00")), ("整体", 7, 3, 7, 2, Decimal("233.33")),
        ("整体", 30, 3, 7, 2, Decimal("233.33")), ("潜力用户", 0, 2, 2, 0, Decimal("100.00")),
        ("高价值用户", 0, 1, 3, 1, Decimal("300.00"))]


def test_period_overview_without_rows_has_its_overall_rows(spark):
    sends, uses, agents = _frames(spark)
    assert _overview(sends.limit(0), uses.limit(0), agents) == [("整体", n, 0, 0, 0, Decimal("0.00")) for n in (1, 7, 30)]


def test_period_overview_reads_the_sends_for_its_rows_and_its_uses_only(spark, small_dir):
    from quaystone.plans.promo.base import read_promo

    t = read_promo(spark, small_dir)
    rfm = reports.promo_rfm_quantile(t.sends, t.uses)
    plan = reports.promo_period_overview(t.sends, t.uses, t.agent, rfm)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("promo_send.parquet") == 2 and plan.count("promo_use.parquet") == 1


def test_fixed_rfm_scores_and_tiers(spark):
    sends, uses, _ = _frames(spark)
    rfm = {r.consumer_id: r for r in dashboard.promo_rfm_fixed(sends, uses).collect()}
    # Anchor is the latest parsed time: 2025-03-31.
    assert (rfm["U1"].R, rfm["U1"].F, rfm["U1"].M) == (1, 2, Decimal("15.00"))
    assert (rfm["U1"].R_score, rfm["U1"].F_score, rfm["U1"].M_score, rfm["U1"].RFM_total) == (5, 2, 1, 8)
    assert rfm["U1"].user_level == "一般用户"
    # U2: S2 is used once without an amount; S3 has a junk send time, so only one joined row has a send time.
    assert (rfm["U2"].F, rfm["U2"].M) == (1, Decimal("1.00"))
