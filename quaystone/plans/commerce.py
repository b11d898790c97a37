"""Commerce traffic: raw app log lines to page-view and login facts.

Each landed line is one JSON document ``{common, page | start | err, ts}``.
It is parsed once with a declared schema (``from_json``), so every field is
read in the same pass and Catalyst prunes the members no output uses.  ``ts``
is epoch milliseconds when it is all digits (a JSON number or a digit
string), otherwise UTC text; local times are GMT+8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone.functions.columns import epoch_millis_to_ntz, parse_wall_clock
from quaystone.operators.calendar import calendar_days
from quaystone.sources import storage
from quaystone.sources.tables import read_table, table_path

LOCAL_ZONE_HOURS = 8

_S = T.StringType()
COMMON_FIELDS = ["ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc", "sid"]
PAGE_FIELDS = ["page_id", "last_page_id", "item", "item_type", "from_pos_id", "from_pos_seq", "refer_id",
               "during_time"]
# Every leaf is read as text: numbers keep their plain digits and are cast where a number is wanted.
APP_LOG_SCHEMA = T.StructType([
    T.StructField("common", T.StructType([T.StructField(f, _S) for f in COMMON_FIELDS])),
    T.StructField("page", T.StructType([T.StructField(f, _S) for f in PAGE_FIELDS])),
    T.StructField("start", _S),
    T.StructField("err", _S),
    T.StructField("ts", _S),
])

PAGE_VIEW_COLUMNS = [
    "province_id", "brand", "channel", "is_new", "model", "mid_id", "operate_system", "user_id", "version_code",
    "session_id", "page_item", "page_item_type", "last_page_id", "page_id", "from_pos_id", "from_pos_seq",
    "refer_id", "during_time", "date_id", "view_time", "dt",
]
LOGIN_COLUMNS = ["session_id", "user_id", "date_id", "login_time", "channel", "province_id", "version_code",
                 "mid_id", "brand", "model", "operate_system"]


def parse_app_log(app_log: DataFrame) -> DataFrame:
    """Parsed documents with ``event_ts`` (UTC) and ``local_ts`` (GMT+8), plus the landing ``dt``."""
    doc = app_log.select(F.from_json("log", APP_LOG_SCHEMA).alias("doc"), "dt")
    ts = F.col("doc.ts")
    event = F.when(ts.rlike(r"^\d+$"), epoch_millis_to_ntz(ts.try_cast("long"))).otherwise(parse_wall_clock(ts))
    return doc.select("doc", "dt", event.alias("event_ts")).withColumn(
        "local_ts", F.timestamp_add("HOUR", F.lit(LOCAL_ZONE_HOURS), F.col("event_ts")))


def page_events(app_log: DataFrame) -> DataFrame:
    """Page-view rows with the parsed event time kept as ``event_ts`` for ordering."""
    d = parse_app_log(app_log).where(F.col("doc.page").isNotNull())

    def c(field: str):
        return F.col(f"doc.common.{field}")

    def p(field: str):
        return F.col(f"doc.page.{field}")

    return d.select(
        c("ar").alias("province_id"), c("ba").alias("brand"), c("ch").alias("channel"), c("is_new").alias("is_new"),
        c("md").alias("model"), c("mid").alias("mid_id"), c("os").alias("operate_system"),
        c("uid").alias("user_id"), c("vc").alias("version_code"), c("sid").alias("session_id"),
        p("item").alias("page_item"), p("item_type").alias("page_item_type"), p("last_page_id").alias("last_page_id"),
        p("page_id").alias("page_id"), p("from_pos_id").alias("from_pos_id"),
        p("from_pos_seq").alias("from_pos_seq"), p("refer_id").alias("refer_id"),
        p("during_time").try_cast("long").alias("during_time"),
        F.date_format("local_ts", "yyyy-MM-dd").alias("date_id"),
        F.date_format("local_ts", "yyyy-MM-dd HH:mm:ss").alias("view_time"),
        "dt",
        "event_ts",
    )


def commerce_page_view(app_log: DataFrame) -> DataFrame:
    """One row per line with a page object; repeated lines stay repeated."""
    return page_events(app_log).select(*PAGE_VIEW_COLUMNS)


def _login_order():
    """Earliest event first (NULL times last), then the output fields in column order."""
    return F.struct(
        F.col("event_ts").isNull().alias("_late"),
        F.col("event_ts").alias("_ts"),
        F.col("user_id"),
        F.col("date_id"),
        F.col("view_time").alias("login_time"),
        *[F.col(c) for c in LOGIN_COLUMNS[4:]],
    )


def commerce_user_login(app_log: DataFrame) -> DataFrame:
    """The first page event with a user in each session (NULL session ids form one group).

    The earliest event time wins (NULL times last); ties go to the smallest
    remaining output fields in column order.  ``min`` of one ordering struct is
    combined map-side, so a large session group is reduced before the shuffle.
    """
    ev = page_events(app_log).where(F.col("user_id").isNotNull())
    first = ev.groupBy("session_id").agg(F.min(_login_order()).alias("m"))
    return first.select("session_id", *[F.col(f"m.{c}").alias(c) for c in LOGIN_COLUMNS[1:]])


def commerce_user_register(app_log: DataFrame) -> DataFrame:
    """Users seen in the log with the day they first appeared, and their events on the ``register`` page.

    Several register events give several rows; a user without one keeps a row with NULL event fields.
    """
    ev = page_events(app_log).where(F.col("user_id").isNotNull())
    users = ev.groupBy("user_id").agg(F.min("date_id").alias("first_seen_date"))
    reg = ev.where(F.col("page_id") == "register").select(
        "user_id", "date_id", F.col("view_time").alias("register_time"), "channel", "province_id", "version_code",
        "mid_id", "brand", "model", "operate_system", "session_id", "dt")
    return users.join(reg, "user_id", "left")


def page_view_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.LongType() if c == "during_time" else T.StringType())
                         for c in PAGE_VIEW_COLUMNS])


def login_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in [*LOGIN_COLUMNS, "dt"]])


def load_traffic_days(spark: SparkSession, app_log: DataFrame, out: str, days: list[str] | None = None) -> DataFrame:
    """Loads landing days into page-view and login tables partitioned by ``dt``.

    Every day is computed from its own lines only (the login is grouped by
    day and session), and only the days loaded are replaced, so rerunning a
    day leaves the others unchanged.  All requested days run as one job.
    Returns the stored page-view table.
    """
    lines = app_log if days is None else app_log.where(F.col("dt").isin(days))
    storage.replace_table(commerce_page_view(lines), f"{out}/dwd_traffic_page_view_inc", ["dt"])
    ev = page_events(lines).where(F.col("user_id").isNotNull())
    logins = ev.groupBy("dt", "session_id").agg(F.min(_login_order()).alias("m")).select(
        "session_id", *[F.col(f"m.{c}").alias(c) for c in LOGIN_COLUMNS[1:]], "dt")
    storage.replace_table(logins, f"{out}/dwd_user_login_inc", ["dt"])
    return spark.read.schema(page_view_schema()).parquet(f"{out}/dwd_traffic_page_view_inc")


def read_logins(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(login_schema()).parquet(f"{out}/dwd_user_login_inc")


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables
# ---------------------------------------------------------------------------


def run_commerce_page_view(spark: SparkSession, base: str) -> DataFrame:
    return commerce_page_view(read_table(spark, base, "app_log"))


def run_commerce_user_login(spark: SparkSession, base: str) -> DataFrame:
    return commerce_user_login(read_table(spark, base, "app_log"))


def run_commerce_user_register(spark: SparkSession, base: str) -> DataFrame:
    return commerce_user_register(read_table(spark, base, "app_log"))


def run_commerce_traffic_daily_load(spark: SparkSession, base: str) -> DataFrame:
    out = storage.source_scoped_path(spark, table_path(base, "app_log"), "commerce", "traffic")
    return load_traffic_days(spark, read_table(spark, base, "app_log"), out)


def staged_calendar(app_log: DataFrame) -> DataFrame:
    """The staged calendar: every date from the first to the last landing day of the app log."""
    return calendar_days(app_log, F.to_date("dt"))


def commerce_dim_date(staged: DataFrame) -> DataFrame:
    """Calendar dimension copied from a staged calendar, with the usual date parts.

    Weeks start on Monday (ISO week numbers); a workday is Monday to Friday.
    """
    d = F.col("date")
    weekday = ((F.dayofweek(d) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")
    return staged.select(
        F.date_format(d, "yyyy-MM-dd").alias("date_id"),
        F.weekofyear(d).cast("int").alias("week_id"),
        weekday.alias("week_day"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        (weekday <= 5).alias("is_workday"),
    )


def run_commerce_dim_date(spark: SparkSession, base: str) -> DataFrame:
    return commerce_dim_date(staged_calendar(read_table(spark, base, "app_log")))
