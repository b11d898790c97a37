"""Shop facts on hand-written rows: a double activity or a split payment never doubles an order line."""

from __future__ import annotations

from decimal import Decimal as D

from quaystone.plans import shop
from quaystone.plans.logistics.transport import scan_fact


def test_order_lines_payments_and_flow(spark):
    orders = spark.createDataFrame(
        [(1, 7, "11", "2025-01-01 10:00:00", D(30), D(5), None, D(25)), (2, 8, "12", "2025-01-02 10:00:00", D(9), None, None, D(9))],
        "id long, user_id long, province_id string, create_time string, original_total_amount decimal(16,2), "
        "activity_reduce_amount decimal(16,2), coupon_reduce_amount decimal(16,2), total_amount decimal(16,2)")
    lines = spark.createDataFrame(
        [(10, 1, 5, D(10), 3, "2025-01-01 10:00:00", D(25), D(5), None, "2025-01-02"),
         (20, 3, 6, D(9), 1, "2025-01-03 10:00:00", D(9), None, None, "2025-01-03")],
        "id long, order_id long, sku_id long, order_price decimal(16,2), sku_num long, create_time string, "
        "split_total_amount decimal(16,2), split_activity_amount decimal(16,2), split_coupon_amount decimal(16,2), dt string")
    activities = spark.createDataFrame([(1, 10, 4, 40), (2, 10, 3, 30)],
                                       "id long, order_detail_id long, activity_id long, activity_rule_id long")
    coupons = spark.createDataFrame([], "id long, order_detail_id long, coupon_id long")
    payments = spark.createDataFrame(
        [(1, 1, "1101", D(20), "1602", "2025-01-01 11:00:00"), (2, 1, "1102", D(5), "1602", "2025-01-02 09:00:00"),
         (3, 2, "1101", D(9), "1601", None)],
        "id long, order_id long, payment_type string, total_amount decimal(16,2), payment_status string, callback_time string")
    statuses = spark.createDataFrame([(1, 1, "1004", "2025-01-05 00:00:00"), (2, 2, "1003", "2025-01-03 00:00:00")],
                                     "id long, order_id long, order_status string, create_time string")
    dictionary = spark.createDataFrame([("1102", "card")], "dic_code string, dic_name string")

    detail = shop.commerce_order_detail(lines, orders, activities, coupons)
    rows = {r.id: r for r in detail.collect()}
    assert (rows[10].user_id, rows[10].activity_id, rows[10].activity_rule_id) == (7, 3, 30)
    assert (rows[10].split_original_amount, rows[10].split_coupon_amount) == (D(30), D(0))
    assert len(rows) == 2 and rows[20].user_id is None

    (paid,) = shop.commerce_pay_detail(detail, payments, dictionary).collect()
    assert (paid.id, paid.payment_type_name, paid.date_id) == (10, "card", "2025-01-02")

    coupons = spark.createDataFrame([(5, 10, 77), (6, 99, 78)], "id long, order_detail_id long, coupon_id long")
    used = shop.commerce_coupon_used(coupons, lines, orders).orderBy("id").collect()
    assert [(r.coupon_id, r.user_id, r.order_id, r.date_id, r.coupon_amount) for r in used] == [
        (77, 7, 1, "2025-01-01", D(0)), (78, None, None, None, None)]

    flow = shop.commerce_trade_flow(orders, payments, statuses).orderBy("id", "callback_time").collect()
    assert [(r.id, r.payment_amount, r.callback_date, r.finish_date) for r in flow] == [
        (1, D(20), "2025-01-01", "2025-01-05"), (1, D(5), "2025-01-02", "2025-01-05"), (2, D(0), None, None)]


def test_accounts_are_masked(spark):
    # Made-up accounts.
    users = spark.createDataFrame(
        [(1, "Ann", "13812345678", "ann@example.com", "1", None, None, "2025-01-01 08:00:00", "2025-02-01 08:00:00"),
         (2, None, "12", "no address", "1", None, None, "2025-01-01 08:00:00", None)],
        "id long, name string, phone_num string, email string, user_level string, birthday string, gender string, "
        "create_time string, operate_time string")
    one, two = shop.commerce_dim_user(users).orderBy("id").collect()
    assert (one.name, one.phone_num, one.email, one.start_date) == ("A*", "138********", "*@example.com", "2025-02-01")
    assert (two.name, two.phone_num, two.email, two.start_date) == (None, None, None, "2025-01-01")


def test_a_repeated_scan_counts_once(spark):
    image = ("struct<id:long,order_id:long,org_id:long,inbound_time:string,inbound_emp_id:long,sort_time:string,"
             "sorter_emp_id:long,update_time:string,is_deleted:string>")
    first, last = ((1, 5, 9, "2025-01-01 01:00:00", 3, t, 4, t, "0") for t in ("2025-01-01 02:00:00", "2025-01-02 03:00:00"))
    changes = spark.createDataFrame([("c", first, None, 1, "2025-01-01"), ("u", last, first, 2, "2025-01-02")],
                                    f"op string, after {image}, before {image}, ts long, dt string")
    (row,) = scan_fact(changes, "sort").collect()
    assert (row.order_id, row.sort_time, row.dt) == (5, "2025-01-02 03:00:00", "2025-01-02")
