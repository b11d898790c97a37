"""Shop boards that show how visitors move and what they buy."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.functions.columns import round_rate_percent
from quaystone.plans.commerce import run_commerce_page_view
from quaystone.plans.logistics.summaries import horizon_rows
from quaystone.plans.shop import PAID, read_snapshot

AS_OF = dt.date(2025, 3, 31)
BOARD_DAYS = (1, 7, 30)
FUNNEL_STAGES = ("visit", "view", "cart", "order", "pay")
RETENTION_DAYS = 30
AMOUNT = "decimal(16,2)"


def commerce_page_paths(page_views: DataFrame) -> DataFrame:
    """Moves from page to page per day, with each move's share of all moves from its source page.

    Repeated rows count once.  A view without a previous page starts at ``entry``.
    """
    moves = page_views.distinct().groupBy(
        "date_id", F.coalesce("last_page_id", F.lit("entry")).alias("source_page"), F.col("page_id").alias("target_page")
    ).agg(F.count("*").alias("move_count"), F.count_distinct("session_id").alias("session_count"),
          F.count_distinct("user_id").alias("user_count"))
    from_source = F.sum("move_count").over(Window.partitionBy("date_id", "source_page"))
    return moves.withColumn("_all", from_source).select(
        *moves.columns, round_rate_percent("move_count", "_all").cast("decimal(5,2)").alias("move_rate"))


def commerce_product_board(page_views: DataFrame, lines: DataFrame, orders: DataFrame, skus: DataFrame,
                           as_of: dt.date = AS_OF) -> DataFrame:
    """Views, visitors, orders, buyers and sales per SKU over the last 1, 7 and 30 days.

    Views and order lines are stacked and grouped once, so a best-selling SKU is
    summed before the shuffle.  SKUs with neither a view nor a line have no row.
    """
    names = skus.select(F.col("id").alias("sku_id"), "sku_name")
    views = page_views.distinct().where("page_id = 'item_detail' and page_item_type = 'sku_id'").join(
        names.select("sku_id", F.col("sku_id").cast("string").alias("page_item")), "page_item").select(
        "sku_id", F.col("date_id").alias("day"), F.lit(1).alias("view"), F.col("user_id").alias("visitor"))
    buyers = orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("buyer"))
    sales = lines.join(buyers, "order_id", "left").select(
        "sku_id", F.substring("create_time", 1, 10).alias("day"), "order_id", "buyer", "sku_num", "split_total_amount")
    rows = horizon_rows(views.unionByName(sales, allowMissingColumns=True), F.col("day").try_cast("date"), as_of, BOARD_DAYS)
    board = rows.groupBy("recent_days", "sku_id").agg(
        F.count("view").alias("view_count"), F.count_distinct("visitor").alias("visitor_count"),
        F.count_distinct("order_id").alias("order_count"), F.count_distinct("buyer").alias("buyer_count"),
        F.coalesce(F.sum("sku_num"), F.lit(0)).alias("sale_num"),
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast("decimal(16,2)").alias("sale_amount"))
    return board.join(names, "sku_id").select(
        F.lit(as_of.isoformat()).alias("dt"), "recent_days", "sku_id", "sku_name", "view_count", "visitor_count",
        "order_count", "buyer_count", "sale_num", "sale_amount",
        round_rate_percent("buyer_count", "visitor_count").cast("decimal(16,2)").alias("buy_rate"))


def commerce_conversion_funnel(page_views: DataFrame, orders: DataFrame, payments: DataFrame,
                               as_of: dt.date = AS_OF) -> DataFrame:
    """Users who visited, viewed a product, opened the cart, ordered and paid in the last 1, 7 and 30 days.

    A user counts for a stage after doing it and every earlier one within the days, in any order.  Each user is reduced
    to the days since they last did each stage; the latest of these over a stage and all before it tells which of the
    three windows hold them all, so one grouping by user serves all fifteen rows.
    """
    def events(df: DataFrame, user: str, day: str, stage: Column) -> DataFrame:
        age = F.datediff(F.lit(as_of), F.substring(day, 1, 10).try_cast("date"))
        return df.select(F.col(user).cast("string").alias("user"), age.alias("age"), stage.alias("stages"))

    pages = F.array(F.lit("visit"), F.when(F.col("page_id") == "item_detail", "view").when(F.col("page_id") == "cart", "cart"))
    done = (events(page_views, "user_id", "date_id", pages)
            .union(events(orders, "user_id", "create_time", F.array(F.lit("order"))))
            .union(events(payments.where(F.col("payment_status") == PAID), "user_id", "callback_time", F.array(F.lit("pay")))))
    per_user = done.where("user is not null and age >= 0").groupBy("user").agg(
        *[F.min(F.when(F.array_contains("stages", s), F.col("age"))).alias(s) for s in FUNNEL_STAGES])

    def reached(stage_no: int, days: int) -> Column:
        return F.count_if(reduce(lambda a, b: a & b, (F.col(s) < days for s in FUNNEL_STAGES[:stage_no])))

    counts = per_user.agg(*[
        F.array(*[reached(n, days) for n in range(1, len(FUNNEL_STAGES) + 1)]).alias(f"of_{days}") for days in BOARD_DAYS])
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(days).alias("recent_days"), F.lit(n).alias("stage_no"), F.lit(s).alias("stage"),
                 F.col(f"of_{days}")[n - 1].alias("user_count"),
                 (F.col(f"of_{days}")[n - 2] if n > 1 else F.lit(None).cast("long")).alias("before"))
        for days in BOARD_DAYS for n, s in enumerate(FUNNEL_STAGES, 1)])).alias("r")).select("r.*")
    return rows.select("recent_days", "stage_no", "stage", "user_count",
                       round_rate_percent("user_count", "before").cast("decimal(5,2)").alias("step_rate"))


def commerce_user_retention(page_views: DataFrame, as_of: dt.date = AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """How many of the users who registered on a date came back on each of the following days.

    Users register on the first date they saw the page ``register``.  Days after ``as_of`` have no row yet; days on
    which nobody came back have one.  Page views are first reduced to one row per user and date.
    """
    visits = page_views.where("user_id is not null and date_id is not null").groupBy(
        "user_id", F.col("date_id").cast("date").alias("day")).agg(F.bool_or(F.col("page_id") == "register").alias("registers"))
    registered = F.min(F.when(F.col("registers"), F.col("day"))).over(Window.partitionBy("user_id"))
    later = visits.withColumn("register_date", registered).withColumn("day_no", F.datediff("day", "register_date"))
    counts = later.where(F.col("day_no").between(0, days)).groupBy("register_date", "day_no").count()
    by_date = counts.groupBy("register_date").agg(F.map_from_entries(F.collect_list(F.struct("day_no", "count"))).alias("seen"))
    past = F.least(F.lit(days), F.datediff(F.lit(as_of), "register_date"))
    return by_date.where(past >= 1).select("register_date", "seen", F.explode(F.sequence(F.lit(1), past)).alias("day_no")).select(
        F.col("register_date").cast("string").alias("register_date"), "day_no", F.col("seen")[0].alias("register_count"),
        F.coalesce(F.col("seen")[F.col("day_no")], F.lit(0).cast("long")).alias("retained_count")).select(
        "*", round_rate_percent("retained_count", "register_count").cast("decimal(5,2)").alias("retention_rate"))


def commerce_coupon_board(coupons: DataFrame, lines: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Orders placed with each coupon, those of them paid at any time, discount and sales for 1, 7 and 30 days.

    A line linked to one coupon twice counts once.
    """
    links = coupons.where("coupon_id is not null").select("coupon_id", F.col("order_detail_id").alias("id")).distinct()
    paid = payments.where(F.col("payment_status") == PAID).select("order_id", F.col("order_id").alias("paid_order")).distinct()
    used = horizon_rows(lines.join(links, "id").join(paid, "order_id", "left"),
                        F.substring("create_time", 1, 10).try_cast("date"), as_of, BOARD_DAYS)
    return used.groupBy(F.col("recent_days").cast("int").alias("recent_days"), "coupon_id").agg(
        F.count_distinct("order_id").alias("order_count"), F.count_distinct("paid_order").alias("paid_count"),
        F.coalesce(F.sum("split_coupon_amount"), F.lit(0)).cast(AMOUNT).alias("discount_amount"),
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(AMOUNT).alias("sale_amount")).select(
        "recent_days", "coupon_id", "order_count", "paid_count",
        round_rate_percent("paid_count", "order_count").cast(AMOUNT).alias("paid_rate"), "discount_amount", "sale_amount")


def run_commerce_conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    return commerce_conversion_funnel(run_commerce_page_view(spark, base), *(
        read_snapshot(spark, base, t) for t in ("order_info", "payment_info")))


def run_commerce_user_retention(spark: SparkSession, base: str) -> DataFrame:
    return commerce_user_retention(run_commerce_page_view(spark, base))


def run_commerce_coupon_board(spark: SparkSession, base: str) -> DataFrame:
    return commerce_coupon_board(*(
        read_snapshot(spark, base, t) for t in ("order_detail_coupon", "order_detail", "payment_info")))


def run_commerce_page_paths(spark: SparkSession, base: str) -> DataFrame:
    return commerce_page_paths(run_commerce_page_view(spark, base))


def run_commerce_product_board(spark: SparkSession, base: str) -> DataFrame:
    return commerce_product_board(run_commerce_page_view(spark, base), *(
        read_snapshot(spark, base, t) for t in ("order_detail", "order_info", "sku_info")))
