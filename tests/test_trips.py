"""Trip summaries, transport reports and shop boards on hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from quaystone.plans import boards, shop
from quaystone.plans.logistics import trips

DAY = dt.date(2025, 3, 31)


def _typed_trips(spark):
    rows = [
        # Late by an hour; on time; no estimate, on the first of 30 days; one day too old.
        (1, 10, 100, 5, 900, "Ann", 3, D(10), 600, "2025-03-31 10:00:00", dt.datetime(2025, 3, 31, 9), "2025-03-31", "box"),
        (2, 10, 100, 5, 900, "Ann", 4, D(20), 900, "2025-03-31 08:00:00", dt.datetime(2025, 3, 31, 9), "2025-03-31", "box"),
        (3, None, 100, 6, 901, "Bob", 1, None, 60, "2025-03-02 08:00:00", None, "2025-03-02", None),
        (4, 10, 100, 5, 900, "Ann", 7, D(50), 10, "2025-03-01 08:00:00", None, "2025-03-01", "box"),
    ]
    return spark.createDataFrame(
        rows, "id long, shift_id long, line_id long, start_org_id long, driver1_emp_id long, driver1_name string, "
              "order_num long, actual_distance decimal(16,2), finish_dur_sec long, actual_end_time string, "
              "estimate_end_time timestamp_ntz, dt string, truck_type string"
    ).selectExpr("*", "truck_type as truck_type_name", "cast(null as long) as driver2_emp_id", "'' as driver2_name")


def test_shift_and_driver_sums_and_late_trips(spark):
    shift_nd = trips.logistics_shift_nd(_typed_trips(spark), DAY)
    drivers = {(r.recent_days, r.driver1_name): r for r in trips.logistics_driver_stats(shift_nd, DAY).collect()}
    assert set(drivers) == {(7, "Ann"), (30, "Ann"), (30, "Bob")}
    ann = drivers[30, "Ann"]
    assert (ann.trip_count, ann.trip_distance, ann.mean_distance, ann.mean_duration_sec, ann.late_count) == (
        2, D(30), D(15), D(750), 1)
    assert (drivers[30, "Bob"].trip_distance, drivers[30, "Bob"].late_count) == (D(0), 0)
    shifts = {(r.recent_days, r.shift_id): r.order_count for r in trips.logistics_shift_stats(shift_nd, DAY).collect()}
    assert shifts == {(7, 10): 7, (30, 10): 7, (30, None): 1}


def test_organisations_add_up_waybills_and_trips(spark):
    places = spark.createDataFrame([(5, "Hub", 1, "City", 2, "Province")],
                                   "org_id long, org_name string, city_id long, city_name string, province_id long, "
                                   "province_name string")
    trip_1d = trips.logistics_trip_1d(_typed_trips(spark), places)
    placed = spark.createDataFrame([("2025-03-31", 5, "Hub", 1, "City", 2, D(9)), ("2025-03-20", 7, "Stop", 1, "City", 1, D(4))],
                                   "dt string, org_id long, org_name string, city_id long, city_name string, "
                                   "order_count long, order_amount decimal(16,2)")
    city = {(r.recent_days, r.city_id): r for r in trips.place_stats(placed, trip_1d, "city", DAY).collect()}
    assert (city[1, 1].order_count, city[1, 1].trip_count, city[1, 1].mean_distance) == (2, 2, D(15))
    assert (city[30, 1].order_amount, city[30, 1].trip_distance, city[30, None].trip_count) == (D(13), D(30), 1)
    org = {(r.recent_days, r.org_id): r for r in trips.place_stats(placed, trip_1d, "org", DAY).collect()}
    assert (org[30, 7].trip_count, org[30, 7].mean_distance) == (0, None)
    empty = trips.logistics_trip_stats(trip_1d.where("false"), DAY).collect()
    assert sorted((r.recent_days, r.trip_count, r.trip_distance) for r in empty) == [(n, 0, D(0)) for n in (1, 7, 30)]


def test_moves_between_pages(spark):
    views = spark.createDataFrame(
        [("d", None, "home", "s1", "u1"), ("d", None, "home", "s1", "u1"), ("d", None, "home", None, None),
         ("d", None, "cart", "s2", None), ("d", "home", None, "s1", "u1")],
        "date_id string, last_page_id string, page_id string, session_id string, user_id string")
    moves = {(r.source_page, r.target_page): tuple(r)[3:] for r in boards.commerce_page_paths(views).collect()}
    assert moves == {("entry", "home"): (2, 1, 1, D("66.67")), ("entry", "cart"): (1, 1, 0, D("33.33")),
                     ("home", None): (1, 1, 1, D(100))}


def test_activity_rules_in_words(spark):
    activities = spark.createDataFrame([(1, "Sale", None, "a", "b", "c")],
                                       "id long, activity_name string, activity_desc string, start_time string, "
                                       "end_time string, create_time string")
    rules = spark.createDataFrame(
        [(1, 1, "3101", D(100), None, D(10), None, 1), (2, 1, "3102", None, 3, None, D(8), 1), (3, 9, "3104", None, None, None, None, 1)],
        "id long, activity_id long, activity_type string, condition_amount decimal(16,2), condition_num long, "
        "benefit_amount decimal(16,2), benefit_discount decimal(16,2), benefit_level long")
    names = spark.createDataFrame([("3101", "money off")], "dic_code string, dic_name string")
    rows = {r.activity_rule_id: r for r in shop.commerce_dim_activity(activities, rules, names).collect()}
    assert [rows[i].benefit_rule for i in (1, 2, 3)] == ["10.00 off from 100.00", "pay 8.00/10 from 3 pieces", None]
    assert (rows[1].activity_type_name, rows[3].activity_name) == ("money off", None)


def test_driver_periods_last_while_the_truck_stays_the_same(spark):
    # Made-up trips: Ann drives truck 1, then 2, then 1 again; Bob joins once as second driver.
    rows = [(1, 7, "Ann", None, None, 1, "2025-01-01 08:00:00"), (2, 7, "Ann", None, None, 1, "2025-01-02 08:00:00"),
            (3, 7, "Anna", 8, "Bob", 2, "2025-01-03 08:00:00"), (4, 7, "Ann", None, None, 1, "2025-01-04 08:00:00"),
            (5, 8, "Bob", None, None, None, "2025-01-05 08:00:00"), (6, 8, "Bob", None, None, None, "2025-01-06 08:00:00"),
            (7, 8, "Bob", None, None, 3, None)]
    driven = spark.createDataFrame(rows, "id long, driver1_emp_id long, driver1_name string, driver2_emp_id long, "
                                         "driver2_name string, truck_id long, actual_start_time string")
    trucks = spark.createDataFrame([(1, "T1", 5, "north", 9, "hub")], "id long, truck_no string, team_id long, "
                                                                     "team_name string, org_id long, org_name string")
    found = trips.logistics_dim_driver(driven, trucks).orderBy("driver_id", "start_time").collect()
    assert [(r.driver_id, r.driver_name, r.truck_id, r.team_name, r.start_time[8:10], r.end_time and r.end_time[8:10],
             r.trip_count) for r in found] == [
        (7, "Ann", 1, "north", "01", "03", 2), (7, "Anna", 2, None, "03", "04", 1), (7, "Ann", 1, "north", "04", None, 1),
        (8, "Bob", 2, None, "03", "05", 1), (8, "Bob", None, None, "05", None, 2)]
