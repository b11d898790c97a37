"""Shop dimensions and trade facts from the snapshot feed.

The feed carries the rows of many database tables; ``read_snapshot`` takes one
of them and keeps one row of each set of copies.  Facts are joined on order and
line ids, which no hot product or user shares, so no join meets a skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions.columns import parse_wall_clock
from quaystone.operators.daily_merge import DailyMerge
from quaystone.sources import storage
from quaystone.sources.tables import read_table, table_path

FEED = "snapshot_rows"
PAID, FINISHED = "1602", "1004"
OPEN_END = "9999-12-31"
MOST_PROMO_AMOUNT = 5000


def read_snapshot(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the feed; equal rows are copies of one."""
    return read_table(spark, base, FEED).where(F.col(name).isNotNull()).select(f"{name}.*").distinct()


def _named(df: DataFrame, key: str, **columns: str) -> DataFrame:
    """``df`` as a lookup: its id under the name ``key`` and the given columns under new names."""
    return df.select(F.col("id").alias(key), *[F.col(old).alias(new) for new, old in columns.items()])


def _amount(column: str) -> Column:
    return F.coalesce(column, F.lit(0)).cast("decimal(16,2)")


def _day(column: str) -> Column:
    return F.substring(column, 1, 10)


def commerce_dim_activity(activities: DataFrame, rules: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Activity rules with their activity, the type's name and the benefit in words; other types have no words."""
    names = dictionary.select(F.col("dic_code").alias("activity_type"), F.col("dic_name").alias("activity_type_name"))
    kind = F.col("activity_type")
    benefit = (F.when(kind == "3101", F.format_string("%s off from %s", "benefit_amount", "condition_amount"))
               .when(kind == "3102", F.format_string("pay %s/10 from %s pieces", "benefit_discount", "condition_num"))
               .when(kind == "3103", F.format_string("pay %s/10", "benefit_discount")))
    activity = _named(activities, "activity_id", activity_name="activity_name", activity_desc="activity_desc",
                      start_time="start_time", end_time="end_time", create_time="create_time")
    return rules.join(activity, "activity_id", "left").join(names, "activity_type", "left").select(
        F.col("id").alias("activity_rule_id"), *activity.columns, "activity_type", "activity_type_name",
        "condition_amount", "condition_num", "benefit_amount", "benefit_discount", benefit.alias("benefit_rule"),
        "benefit_level")


def page_dim_user(users: DataFrame) -> DataFrame:
    """Page users with a trimmed tag and a typed registration date; text that is no date gives NULL."""
    return users.select("user_id", F.trim("user_tag").alias("user_tag"),
                        F.trim("register_date").try_cast("date").alias("register_date"),
                        F.trim("user_level").alias("user_level"))


def commerce_dim_province(provinces: DataFrame, regions: DataFrame) -> DataFrame:
    """Provinces with their codes and the name of their region."""
    return provinces.join(_named(regions, "region_id", region_name="region_name"), "region_id", "left").select(
        "id", F.col("name").alias("province_name"), "area_code", "iso_code", "iso_3166_2", "region_id", "region_name")


def commerce_dim_user(users: DataFrame) -> DataFrame:
    """First version of every account, open-ended, with name, phone and mail address masked.

    A phone number or address that is malformed becomes NULL, since what to hide in it is unknown.
    """
    phone, email = F.col("phone_num"), F.col("email")
    return users.select(
        "id", F.when(F.length("name") > 0, F.concat(F.substring("name", 1, 1), F.lit("*"))).alias("name"),
        F.when(phone.rlike("^1[0-9]{10}$"), F.concat(F.substring(phone, 1, 3), F.lit("*" * 8))).alias("phone_num"),
        F.when(email.rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+$"),
               F.concat(F.lit("*@"), F.substring_index(email, "@", -1))).alias("email"),
        "user_level", "birthday", "gender", "create_time", "operate_time",
        _day(F.greatest("create_time", "operate_time")).alias("start_date"), F.lit(OPEN_END).alias("end_date"))


def _attributes(values: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Per SKU its distinct attributes in a fixed order; a SKU has few."""
    return values.groupBy("sku_id").agg(F.array_sort(F.collect_set(F.struct(*columns))).alias(name))


def commerce_dim_sku(skus: DataFrame, products: DataFrame, level1: DataFrame, level2: DataFrame, level3: DataFrame,
                     brands: DataFrame, attributes: DataFrame, sale_attributes: DataFrame) -> DataFrame:
    """SKUs with product, three category levels, brand and both attribute lists (empty if a SKU has none)."""
    joined = (
        skus.join(_named(products, "spu_id", spu_name="spu_name"), "spu_id", "left")
        .join(_named(level3, "category3_id", category3_name="name", category2_id="category2_id"), "category3_id", "left")
        .join(_named(level2, "category2_id", category2_name="name", category1_id="category1_id"), "category2_id", "left")
        .join(_named(level1, "category1_id", category1_name="name"), "category1_id", "left")
        .join(_named(brands, "tm_id", tm_name="tm_name"), "tm_id", "left")
        .join(_attributes(attributes, ["attr_id", "value_id", "attr_name", "value_name"], "sku_attr_values")
              .withColumnRenamed("sku_id", "id"), "id", "left")
        .join(_attributes(sale_attributes, ["sale_attr_id", "sale_attr_value_id", "sale_attr_name", "sale_attr_value_name"],
                          "sku_sale_attr_values").withColumnRenamed("sku_id", "id"), "id", "left"))
    return joined.select(
        "id", "price", "sku_name", "sku_desc", "weight", F.coalesce(F.col("is_sale") == 1, F.lit(False)).alias("is_sale"),
        "spu_id", "spu_name", "category3_id", "category3_name", "category2_id", "category2_name", "category1_id",
        "category1_name", "tm_id", "tm_name", F.coalesce("sku_attr_values", F.array()).alias("sku_attr_values"),
        F.coalesce("sku_sale_attr_values", F.array()).alias("sku_sale_attr_values"), "create_time")


def commerce_order_detail(lines: DataFrame, orders: DataFrame, activities: DataFrame, coupons: DataFrame) -> DataFrame:
    """Order lines with user, province, activity and coupon, and the line's share of every amount.

    A line that takes part in an activity or coupon twice keeps the first of them, so lines are never doubled.
    """
    activity = activities.groupBy(F.col("order_detail_id").alias("id")).agg(
        F.min(F.struct("activity_id", "activity_rule_id")).alias("activity"))
    coupon = coupons.groupBy(F.col("order_detail_id").alias("id")).agg(F.min("coupon_id").alias("coupon_id"))
    return (lines.join(_named(orders, "order_id", user_id="user_id", province_id="province_id"), "order_id", "left")
            .join(activity, "id", "left").join(coupon, "id", "left").select(
        "id", "order_id", "user_id", "sku_id", "province_id", "activity.activity_id", "activity.activity_rule_id",
        "coupon_id", _day("create_time").alias("date_id"), "create_time", "sku_num",
        (F.col("order_price") * F.col("sku_num")).cast("decimal(16,2)").alias("split_original_amount"),
        _amount("split_activity_amount").alias("split_activity_amount"),
        _amount("split_coupon_amount").alias("split_coupon_amount"),
        _amount("split_total_amount").alias("split_total_amount"), "dt"))


def commerce_coupon_used(coupons: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Coupons used by order lines, dated by the line, with order, user and the discount that the coupon gave.

    A coupon whose line has not landed keeps its row, without a date.
    """
    line = lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", F.col("create_time").alias("used_time"),
                        _amount("split_coupon_amount").alias("coupon_amount"))
    return (coupons.join(line, "order_detail_id", "left").join(_named(orders, "order_id", user_id="user_id"), "order_id", "left")
            .select("id", "coupon_id", "user_id", "order_id", "order_detail_id", "sku_id", _day("used_time").alias("date_id"),
                    "used_time", "coupon_amount"))


def _payments(payments: DataFrame) -> DataFrame:
    """Per paid order the last payment's type and time and the sum of all payments."""
    return payments.where(F.col("payment_status") == PAID).groupBy("order_id").agg(
        F.max(F.struct("callback_time", "id", "payment_type")).alias("last"),
        F.sum("total_amount").cast("decimal(16,2)").alias("payment_amount"))


def commerce_pay_detail(order_detail: DataFrame, payments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Lines of paid orders, dated by the payment that completed the order, with the payment type's name."""
    paid = _payments(payments).select("order_id", F.col("last.payment_type").alias("payment_type_code"),
                                      F.col("last.callback_time").alias("callback_time"))
    names = dictionary.select(F.col("dic_code").alias("payment_type_code"), F.col("dic_name").alias("payment_type_name"))
    return (order_detail.drop("date_id", "create_time", "dt").join(paid, "order_id").join(names, "payment_type_code", "left")
            .withColumn("date_id", _day("callback_time")))


def commerce_trade_flow(orders: DataFrame, payments: DataFrame, statuses: DataFrame,
                        within: Sequence[str] = ()) -> DataFrame:
    """Orders with the times and amounts of order, payment and completion; steps not reached are NULL.

    An order that is paid in two payments has a row for each.  With ``within``, only rows that agree in those
    columns belong together; the columns are then part of the result.
    """
    key = ["id", *within]
    paid = payments.where(F.col("payment_status") == PAID).select(
        F.col("order_id").alias("id"), *within, "callback_time", F.col("total_amount").alias("payment_amount"))
    finished = statuses.where(F.col("order_status") == FINISHED).select(
        F.col("order_id").alias("id"), *within, F.col("create_time").alias("finish_time"))
    return orders.join(paid, key, "left").join(finished, key, "left").select(
        "id", *within, "user_id", "province_id", "create_time", "callback_time", "finish_time",
        _day("create_time").alias("create_date"), _day("callback_time").alias("callback_date"),
        _day("finish_time").alias("finish_date"), "original_total_amount", "activity_reduce_amount",
        "coupon_reduce_amount", "total_amount", _amount("payment_amount").alias("payment_amount"))


def landed_trade_rows(feed: DataFrame) -> DataFrame:
    """The feed's orders, payments and status changes under the id of their order, with their landing day."""
    order_ids = {"order_info": "id", "payment_info": "order_id", "order_status_log": "order_id"}
    parts = [feed.where(F.col(t).isNotNull()).select(F.col(f"{t}.{field}").alias("key"), F.col(f"{t}.dt").alias("dt"), t)
             for t, field in order_ids.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def flow_of_landed_rows(rows: DataFrame) -> DataFrame:
    """The order flow of each ``as_of`` day, from what ``landed_trade_rows`` gives."""
    tables = [rows.where(F.col(t).isNotNull()).select("as_of", f"{t}.*")
              for t in ("order_info", "payment_info", "order_status_log")]
    return commerce_trade_flow(*tables, within=["as_of"]).withColumn("key", F.col("id"))


def trade_flow_load(spark: SparkSession, out: str, days_per_run: int = 100) -> DailyMerge:
    """The stored order flow under ``out``.

    Payments and completions may land before their order; they wait among the stored rows until it lands.
    """
    return DailyMerge(spark, out, flow_of_landed_rows, days_per_run=days_per_run)


def promo_fact_item(items: DataFrame, products: DataFrame, skus: DataFrame) -> DataFrame:
    """Products and SKUs of discount activities, the discount capped, with product name and SKU spec."""
    removed = F.trim("is_removed")
    return (items.join(products.select("product_id", "product_name"), "product_id", "left")
            .join(skus.select("sku_id", "spec"), "sku_id", "left").select(
        "id", "activity_id", "product_id", "product_name", "sku_id", "spec",
        F.when(F.col("promo_amount").isNotNull(), F.least("promo_amount", F.lit(MOST_PROMO_AMOUNT))).alias("promo_amount"),
        "limit_purchase_count", F.when(removed == "是", True).when(removed == "否", False).alias("is_removed"),
        parse_wall_clock("create_time").alias("create_time")))


def run_commerce_dim_activity(spark: SparkSession, base: str) -> DataFrame:
    return commerce_dim_activity(*(read_snapshot(spark, base, t) for t in ("activity_info", "activity_rule", "base_dic")))


def run_page_dim_user(spark: SparkSession, base: str) -> DataFrame:
    return page_dim_user(read_snapshot(spark, base, "page_user"))


def run_commerce_dim_province(spark: SparkSession, base: str) -> DataFrame:
    return commerce_dim_province(*(read_snapshot(spark, base, t) for t in ("base_province", "base_region")))


def run_commerce_dim_user(spark: SparkSession, base: str) -> DataFrame:
    return commerce_dim_user(read_snapshot(spark, base, "user_info"))


def run_commerce_dim_sku(spark: SparkSession, base: str) -> DataFrame:
    return commerce_dim_sku(*(read_snapshot(spark, base, t) for t in (
        "sku_info", "spu_info", "base_category1", "base_category2", "base_category3", "base_trademark",
        "sku_attr_value", "sku_sale_attr_value")))


def run_commerce_order_detail(spark: SparkSession, base: str) -> DataFrame:
    return commerce_order_detail(*(read_snapshot(spark, base, t) for t in (
        "order_detail", "order_info", "order_detail_activity", "order_detail_coupon")))


def run_commerce_pay_detail(spark: SparkSession, base: str) -> DataFrame:
    return commerce_pay_detail(run_commerce_order_detail(spark, base), read_snapshot(spark, base, "payment_info"),
                               read_snapshot(spark, base, "base_dic"))


def run_commerce_coupon_used(spark: SparkSession, base: str) -> DataFrame:
    return commerce_coupon_used(*(read_snapshot(spark, base, t) for t in ("order_detail_coupon", "order_detail", "order_info")))


def run_commerce_trade_flow(spark: SparkSession, base: str) -> DataFrame:
    return commerce_trade_flow(*(read_snapshot(spark, base, t) for t in (
        "order_info", "payment_info", "order_status_log")))


def run_commerce_trade_daily_load(spark: SparkSession, base: str) -> DataFrame:
    """Merges every landing day into the stored order flow and returns it."""
    out = storage.source_scoped_path(spark, table_path(base, FEED), "commerce", "trade_flow")
    return trade_flow_load(spark, out).merge(landed_trade_rows(read_table(spark, base, FEED)))


def run_promo_fact_item(spark: SparkSession, base: str) -> DataFrame:
    return promo_fact_item(read_snapshot(spark, base, "promo_activity_item"), read_table(spark, base, "promo_product"),
                           read_snapshot(spark, base, "promo_sku"))
