"""Page analytics: raw page log to cleaned details, page-day summaries and the board.

The chain is

    page_log --(stay >= 10 s, known page)--> visit detail --> visit summary --+
    page_log --(click_count > 0)-----------> click detail --> click summary --+--> trend --> board

Each step is a pure function of DataFrames.  Page-day grouping keys are low
cardinality while page 1 alone holds a tenth of the log, so every aggregate is
one that Spark combines map-side (counts, sums, ``max_by``); the distinct-user
counts are expanded by Spark on (page, day, user) before the final merge, so a
hot page never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.functions.columns import round_half_up_ratio, round_rate_percent
from quaystone.operators.calendar import calendar_days
from quaystone.sources import storage
from quaystone.sources.tables import read_table

MIN_STAY_SECONDS = 10
TREND_DAYS = 30


def page_dim_page(page_info: DataFrame) -> DataFrame:
    """Typed page dimension: the page list with fixed output types, values untouched."""
    return page_info.select(
        F.col("page_id").cast("int").alias("page_id"),
        F.col("page_name").cast("string").alias("page_name"),
        F.col("page_type").cast("string").alias("page_type"),
        F.col("page_url").cast("string").alias("page_url"),
    )


def page_visit_detail(page_log: DataFrame, page_info: DataFrame, min_stay: int = MIN_STAY_SECONDS) -> DataFrame:
    """Visits that stayed at least ``min_stay`` seconds on a page the dimension knows.

    Names and types come from the dimension, never from the log's stale copy.
    Repeated log rows stay repeated.  The page list has a fixed, small size, so
    Spark's size estimate turns this into a broadcast hash join.
    """
    pages = page_info.select("page_id", "page_name", "page_type")
    visits = page_log.where(F.col("stay_duration") >= min_stay).select(
        "log_id", "user_id", "page_id", "log_time", "stay_duration"
    )
    return visits.join(pages, "page_id", "inner").select(
        "log_id",
        "user_id",
        "page_id",
        "page_name",
        "page_type",
        F.col("log_time").cast("timestamp_ntz").alias("visit_time"),
        "stay_duration",
        F.to_date("log_time").alias("stat_date"),
    )


def page_click_detail(page_log: DataFrame) -> DataFrame:
    """Every log row with at least one click; no page filter, repeats kept."""
    return page_log.where(F.col("click_count") > 0).select(
        "log_id",
        "user_id",
        "page_id",
        "click_section",
        "click_count",
        "guide_pay_amount",
        F.to_date("log_time").alias("stat_date"),
    )


def page_visit_summary(visit_detail: DataFrame) -> DataFrame:
    """Per page and day: page views, distinct visitors and mean stay (half-up, 2 places)."""
    agg = visit_detail.groupBy("page_id", "stat_date").agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct("user_id").alias("uv"),
        F.sum(F.col("stay_duration").cast("long")).alias("_stay_sum"),
        F.count("stay_duration").alias("_stay_n"),
    )
    return agg.select(
        "page_id",
        "stat_date",
        "pv",
        "uv",
        round_half_up_ratio("_stay_sum", "_stay_n", 2).try_cast("decimal(5,2)").alias("avg_stay_duration"),
    )


def page_click_summary(click_detail: DataFrame) -> DataFrame:
    """Per page and day: clicks, clicking users, guided payment and top section.

    The top section is that of the single row with the most clicks (ties to
    the greatest section name), not the section with the largest total.
    """
    section = F.col("click_section")
    return click_detail.groupBy("page_id", "stat_date").agg(
        F.sum("click_count").cast("int").alias("total_click"),
        F.count_distinct("user_id").alias("click_users"),
        F.sum("guide_pay_amount").cast("decimal(12,2)").alias("total_guide_pay"),
        F.max_by(
            F.when(section.isNotNull(), section),
            F.when(section.isNotNull(), F.struct(F.col("click_count"), section)),
        ).alias("top_click_section"),
    )


def page_trend_summary(visit_summary: DataFrame, click_summary: DataFrame) -> DataFrame:
    """Page-days with both visits and clicks: visitors and clicking users."""
    return visit_summary.join(click_summary, ["page_id", "stat_date"], "inner").select(
        "page_id",
        "stat_date",
        F.col("uv").alias("visitor_count"),
        F.col("click_users").alias("click_count"),
    )


def with_uv_trend(page_days: DataFrame, days: int = TREND_DAYS, uv_col: str = "visitor_count") -> DataFrame:
    """Adds ``last_30d_uv_trend``: ``yyyy-MM-dd:uv`` entries of the page's last ``days`` dates, oldest first.

    ``page_days`` holds one row per page-day of the trend summary.  A range
    frame over the page's own days replaces a band self-join: each window
    partition is one page's dates, so its size grows with the calendar and
    not with the log.
    """
    w = Window.partitionBy("page_id").orderBy(F.unix_date("stat_date")).rangeBetween(-(days - 1), 0)
    entry = F.struct(
        F.col("stat_date").alias("d"),
        F.concat(F.date_format("stat_date", "yyyy-MM-dd"), F.lit(":"), F.col(uv_col).cast("string")).alias("t"),
    )
    entries = F.array_sort(F.collect_list(entry).over(w))
    return page_days.withColumn("last_30d_uv_trend", F.array_join(F.transform(entries, lambda e: e["t"]), ","))


def page_analysis_board(
    visit_summary: DataFrame, click_summary: DataFrame, page_info: DataFrame, days: int = TREND_DAYS
) -> DataFrame:
    """The published board: one row per known page-day with both visits and clicks.

    The visit and click summaries are joined once; those page-days are exactly
    the trend summary's rows, so the 30-day trend window runs over the same
    joined rows and each summary is computed a single time.
    """
    both = visit_summary.select("page_id", "stat_date", "pv", "uv").join(
        click_summary.select("page_id", "stat_date", "total_click", "total_guide_pay", "top_click_section"),
        ["page_id", "stat_date"], "inner")
    board = with_uv_trend(both, days, uv_col="uv").join(
        page_info.select("page_id", "page_name", "page_type"), "page_id", "inner")
    return board.select(
        F.col("page_id").cast("int").alias("page_id"),
        "stat_date",
        "page_name",
        "page_type",
        "pv",
        "uv",
        "total_click",
        round_rate_percent("total_click", "pv").cast("decimal(8,2)").alias("click_rate"),
        "total_guide_pay",
        "top_click_section",
        "last_30d_uv_trend",
    )


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables
# ---------------------------------------------------------------------------


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "page_log"), read_table(spark, base, "page_info")


def run_page_dim_page(spark: SparkSession, base: str) -> DataFrame:
    return page_dim_page(read_table(spark, base, "page_info"))


def run_page_visit_detail(spark: SparkSession, base: str) -> DataFrame:
    return page_visit_detail(*_inputs(spark, base))


def run_page_click_detail(spark: SparkSession, base: str) -> DataFrame:
    return page_click_detail(read_table(spark, base, "page_log"))


def run_page_visit_summary(spark: SparkSession, base: str) -> DataFrame:
    return page_visit_summary(page_visit_detail(*_inputs(spark, base)))


def run_page_click_summary(spark: SparkSession, base: str) -> DataFrame:
    return page_click_summary(page_click_detail(read_table(spark, base, "page_log")))


def run_page_trend_summary(spark: SparkSession, base: str) -> DataFrame:
    log, info = _inputs(spark, base)
    return page_trend_summary(page_visit_summary(page_visit_detail(log, info)), page_click_summary(page_click_detail(log)))


def run_page_analysis_board(spark: SparkSession, base: str) -> DataFrame:
    log, info = _inputs(spark, base)
    visits = page_visit_summary(page_visit_detail(log, info))
    clicks = page_click_summary(page_click_detail(log))
    return page_analysis_board(visits, clicks, info)


def refresh_page_board(spark: SparkSession, page_log: DataFrame, page_info: DataFrame, out: str) -> DataFrame:
    """Runs the page chain and stores every layer under ``out``; returns the stored board.

    Each layer is written once and the next layer reads the stored copy, which
    also cuts the lineage.  Every write replaces the table, so a rerun on the
    same input leaves identical contents.
    """
    paths = {name: f"{out}/{name}" for name in (
        "dwd_page_visit_detail", "dwd_page_click_detail", "dws_page_visit_summary",
        "dws_page_click_summary", "dws_page_trend_summary", "ads_page_analysis_board")}
    storage.replace_table(page_visit_detail(page_log, page_info), paths["dwd_page_visit_detail"])
    storage.replace_table(page_click_detail(page_log), paths["dwd_page_click_detail"])
    visits = page_visit_summary(spark.read.parquet(paths["dwd_page_visit_detail"]))
    storage.replace_table(visits, paths["dws_page_visit_summary"])
    clicks = page_click_summary(spark.read.parquet(paths["dwd_page_click_detail"]))
    storage.replace_table(clicks, paths["dws_page_click_summary"])
    visits = spark.read.parquet(paths["dws_page_visit_summary"])
    clicks = spark.read.parquet(paths["dws_page_click_summary"])
    storage.replace_table(page_trend_summary(visits, clicks), paths["dws_page_trend_summary"])
    storage.replace_table(page_analysis_board(visits, clicks, page_info), paths["ads_page_analysis_board"])
    return spark.read.parquet(paths["ads_page_analysis_board"])


def run_page_board_refresh(spark: SparkSession, base: str) -> DataFrame:
    log, info = _inputs(spark, base)
    return refresh_page_board(spark, log, info, storage.storage_path(spark, "pages"))


# Days of the month that carry a promotion.
PROMOTION_DAYS = (5, 15, 25)


def page_dim_calendar(days: DataFrame, promotion_days: tuple[int, ...] = PROMOTION_DAYS) -> DataFrame:
    """Calendar for page reports: week of month, weekend flag and promotion-day flag per date.

    The weekend flag is derived from the date (Saturday and Sunday).
    """
    d = F.col("date")
    return days.select(
        d.alias("date_id"),
        F.ceil(F.dayofmonth(d) / F.lit(7)).cast("int").alias("week_of_month"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.dayofmonth(d).isin(*promotion_days).alias("is_promotion_day"),
    )


def run_page_dim_calendar(spark: SparkSession, base: str) -> DataFrame:
    """The page calendar over every date from the first to the last page-log day."""
    return page_dim_calendar(calendar_days(read_table(spark, base, "page_log"), F.to_date("log_time")))
