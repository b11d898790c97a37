"""Promo dashboard: overview, daily trend, activity and agent effect, and fixed-threshold RFM tiers.

The tier-split tables take the consumer tier from one RFM result; the
dashboard build stores that result once and every tier table reads the
stored copy, so RFM is computed a single time per build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.functions.columns import fraction, score_at_least, score_at_most
from quaystone.plans.promo.base import PromoTables, clean_agents, cluster_promo, read_promo, tier_of
from quaystone.plans.promo.measures import funnel, mean_promo, tier_funnel, zero, zero_amount
from quaystone.sources import storage

# Fixed RFM cut points: (bound, score) pairs, first match wins.
RECENCY_DAYS_CUTS = [(7, 5), (30, 4), (90, 3), (180, 2)]
FREQUENCY_CUTS = [(10, 5), (5, 4), (3, 3), (1, 2)]
MONETARY_CUTS = [(10000, 5), (5000, 4), (1000, 3), (100, 2)]
NO_PAYMENT_RECENCY = 999


def _uses_of_sends(uses: DataFrame, sends: DataFrame, send_cols: list[str]) -> DataFrame:
    """Uses with the chosen columns of their send; uses of unknown sends drop out."""
    return uses.join(sends.select("send_id", *send_cols), "send_id", "inner")


def promo_overview(sends: DataFrame, uses: DataFrame) -> DataFrame:
    """One row: sends, all uses (also of unknown sends), conversion, discount and paid totals."""
    s = sends.agg(F.count(F.lit(1)).alias("total_send_count"),
                  F.sum(F.col("actual_promo_amount").cast("long")).alias("_promo"))
    u = uses.agg(F.count(F.lit(1)).alias("total_pay_count"),
                 F.sum("pay_amount").cast("decimal(20,2)").alias("_pay"))
    both = s.crossJoin(u)
    return both.select(
        F.lit("all").alias("period_type"),
        F.lit("all").alias("period_value"),
        "total_send_count",
        "total_pay_count",
        F.coalesce(fraction("total_pay_count", "total_send_count"), F.lit(0.0)).alias("conversion_rate"),
        zero("_promo").cast("long").alias("total_promo_amount"),
        zero_amount("_pay").alias("total_pay_amount"),
    )


def promo_time_trend(sends: DataFrame, uses: DataFrame) -> DataFrame:
    """Daily sends, uses, paid amount and conversion, plus 7-row and 30-row rolling versions.

    Rolling frames count rows (dates present), not calendar days, and start
    once the date is at least 6 (29) days after the first date.  The window
    runs over the daily series, whose size is the number of dates.
    """
    daily = funnel(
        sends.select(F.to_date("send_ts").alias("stat_date"), "actual_promo_amount"),
        uses.select(F.to_date("pay_ts").alias("stat_date"), "pay_amount", F.lit(None).cast("boolean").alias("is_valid_use")),
        ["stat_date"],
    ).where(F.col("stat_date").isNotNull())
    daily = daily.select("stat_date", "send_count", "use_count", zero_amount("pay_amount").alias("pay_amount"))
    out = [daily.select("stat_date", F.lit("day").alias("period_type"), "send_count", "use_count", "pay_amount")]
    order = Window.orderBy("stat_date")
    first = F.min("stat_date").over(Window.partitionBy())
    for label, n in (("7days", 7), ("30days", 30)):
        w = order.rowsBetween(-(n - 1), 0)
        rolled = daily.select(
            "stat_date",
            F.lit(label).alias("period_type"),
            F.sum("send_count").over(w).cast("long").alias("send_count"),
            F.sum("use_count").over(w).cast("long").alias("use_count"),
            F.sum("pay_amount").over(w).cast("decimal(20,2)").alias("pay_amount"),
            first.alias("_first"),
        ).where(F.col("stat_date") >= F.date_add("_first", n - 1)).drop("_first")
        out.append(rolled)
    stacked = out[0].unionByName(out[1]).unionByName(out[2])
    return stacked.withColumn("conversion_rate", fraction("use_count", "send_count"))


def promo_activity_effect(activity: DataFrame, sends: DataFrame, uses: DataFrame) -> DataFrame:
    """Every activity with sends, discount total, uses, paid total, conversion and a conversion rank."""
    m = funnel(sends.select("activity_id", "actual_promo_amount"),
               _uses_of_sends(uses, sends, ["activity_id"]), ["activity_id"])
    base = activity.select("activity_id", "activity_name", "promo_type", "custom_promo_max")
    out = base.join(m, "activity_id", "left").select(
        "activity_id", "activity_name", "promo_type", "custom_promo_max",
        zero("send_count").cast("long").alias("send_count"),
        zero("promo_amount").cast("long").alias("total_promo_amount"),
        zero("use_count").cast("long").alias("use_count"),
        zero_amount("pay_amount").alias("total_pay_amount"),
    ).withColumn("conversion_rate", fraction("use_count", "send_count"))
    # The activity list is a small dimension, so a global rank over it is cheap.
    w = Window.orderBy(F.col("conversion_rate").desc_nulls_last(), F.col("activity_id").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def promo_agent_performance(agent: DataFrame, sends: DataFrame, uses: DataFrame) -> DataFrame:
    """Every agent with sends, discount total and mean, uses, paid total and conversion."""
    m = funnel(sends.select("customer_service_id", "actual_promo_amount"),
               _uses_of_sends(uses, sends, ["customer_service_id"]), ["customer_service_id"])
    return clean_agents(agent).join(m, "customer_service_id", "left").select(
        "customer_service_id", "cs_name", "shop_id",
        zero("send_count").cast("long").alias("send_count"),
        zero("promo_amount").cast("long").alias("total_promo_amount"),
        mean_promo().alias("avg_promo_amount"),
        zero("use_count").cast("long").alias("use_count"),
        zero_amount("pay_amount").alias("total_pay_amount"),
        fraction("use_count", "send_count").alias("conversion_rate"),
    )


def consumer_activity(sends: DataFrame, uses: DataFrame) -> DataFrame:
    """Per consumer over send ⟕ use: latest pay time, F (joined rows with a send time) and M (paid total)."""
    joined = sends.select("send_id", "consumer_id", "send_ts").join(
        uses.select("send_id", "pay_ts", "pay_amount"), "send_id", "left")
    return joined.groupBy("consumer_id").agg(
        F.max("pay_ts").alias("last_pay_ts"),
        F.count("send_ts").alias("F"),
        F.coalesce(F.sum("pay_amount"), F.lit(0)).cast("decimal(20,2)").alias("M"),
    )


def promo_rfm_fixed(sends: DataFrame, uses: DataFrame) -> DataFrame:
    """RFM tiers with fixed cut points.

    R is the number of calendar days from the consumer's last payment to the
    latest time anywhere in sends or uses (999 if never paid).  The anchor is a
    one-row aggregate attached by a broadcast cross join.
    """
    anchor = sends.agg(F.max("send_ts").alias("_s")).crossJoin(uses.agg(F.max("pay_ts").alias("_u"))).select(
        F.to_date(F.greatest("_s", "_u")).alias("_anchor_date"))
    per = consumer_activity(sends, uses).crossJoin(F.broadcast(anchor))
    r = F.when(F.col("last_pay_ts").isNull(), F.lit(NO_PAYMENT_RECENCY)).otherwise(
        F.datediff("_anchor_date", F.to_date("last_pay_ts")))
    scored = per.select(
        "consumer_id",
        r.cast("int").alias("R"),
        F.col("F").cast("long").alias("F"),
        "M",
    ).select(
        "*",
        score_at_most("R", RECENCY_DAYS_CUTS, 1).cast("int").alias("R_score"),
        score_at_least("F", FREQUENCY_CUTS, 1).cast("int").alias("F_score"),
        score_at_least("M", MONETARY_CUTS, 1).cast("int").alias("M_score"),
    )
    total = (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int")
    return scored.withColumn("RFM_total", total).withColumn("user_level", tier_of("RFM_total"))


def promo_overview_by_tier(sends: DataFrame, uses: DataFrame, rfm: DataFrame) -> DataFrame:
    """The overview measures per consumer tier; a use takes its send's tier."""
    m = tier_funnel(sends, uses, rfm, []).where(F.col("send_count") > 0)
    return m.select(
        "user_level",
        F.lit("all").alias("period_type"),
        F.lit("all").alias("period_value"),
        F.col("send_count").alias("total_send_count"),
        F.col("use_count").alias("total_use_count"),
        fraction("use_count", "send_count").alias("conversion_rate"),
        zero("promo_amount").cast("long").alias("total_promo_amount"),
        zero_amount("pay_amount").alias("total_pay_amount"),
    )


def promo_activity_by_tier(activity: DataFrame, sends: DataFrame, uses: DataFrame, rfm: DataFrame) -> DataFrame:
    """Activity measures per activity and tier; an activity without sends keeps one NULL-tier row."""
    m = tier_funnel(sends, uses, rfm, ["activity_id"]).where(F.col("send_count") > 0)
    base = activity.select("activity_id", "activity_name", "promo_type", "custom_promo_max")
    return base.join(m, "activity_id", "left").select(
        "activity_id", "user_level", "activity_name", "promo_type", "custom_promo_max",
        zero("send_count").cast("long").alias("send_count"),
        zero("promo_amount").cast("long").alias("total_promo_amount"),
        zero("use_count").cast("long").alias("use_count"),
        zero_amount("pay_amount").alias("total_pay_amount"),
        fraction("use_count", "send_count").alias("conversion_rate"),
    )


def promo_agent_by_tier(agent: DataFrame, sends: DataFrame, uses: DataFrame, rfm: DataFrame) -> DataFrame:
    """Agent measures per agent and tier; an agent without sends keeps one NULL-tier row."""
    m = tier_funnel(sends, uses, rfm, ["customer_service_id"]).where(F.col("send_count") > 0)
    return clean_agents(agent).join(m, "customer_service_id", "left").select(
        "customer_service_id", "user_level", "cs_name", "shop_id",
        zero("send_count").cast("long").alias("send_count"),
        zero("promo_amount").cast("long").alias("total_promo_amount"),
        mean_promo().alias("avg_promo_amount"),
        zero("use_count").cast("long").alias("use_count"),
        zero_amount("pay_amount").alias("total_pay_amount"),
        fraction("use_count", "send_count").alias("conversion_rate"),
    )


DASHBOARD_TABLES = (
    "ads_promo_overview", "ads_promo_time_trend", "ads_promo_activity_effect", "ads_promo_agent_performance",
    "ads_promo_rfm", "ads_promo_overview_by_tier", "ads_promo_activity_by_tier", "ads_promo_agent_by_tier",
)


def build_dashboard(spark: SparkSession, t: PromoTables, out: str) -> DataFrame:
    """Stores the eight dashboard tables under ``out``; returns each table's stored row count.

    Distinct sends and uses are stored first, clustered, and all tables read those; the three tier tables read the
    stored RFM.  Every write replaces its table, so a rerun gives the same contents.
    """
    t = cluster_promo(spark, t, "dashboard")
    sends, uses = t.sends, t.uses
    storage.replace_table(promo_overview(sends, uses), f"{out}/ads_promo_overview")
    storage.replace_table(promo_time_trend(sends, uses), f"{out}/ads_promo_time_trend")
    storage.replace_table(promo_activity_effect(t.activity, sends, uses), f"{out}/ads_promo_activity_effect")
    storage.replace_table(promo_agent_performance(t.agent, sends, uses), f"{out}/ads_promo_agent_performance")
    storage.replace_table(promo_rfm_fixed(sends, uses), f"{out}/ads_promo_rfm")
    rfm = spark.read.parquet(f"{out}/ads_promo_rfm")
    storage.replace_table(promo_overview_by_tier(sends, uses, rfm), f"{out}/ads_promo_overview_by_tier")
    storage.replace_table(promo_activity_by_tier(t.activity, sends, uses, rfm), f"{out}/ads_promo_activity_by_tier")
    storage.replace_table(promo_agent_by_tier(t.agent, sends, uses, rfm), f"{out}/ads_promo_agent_by_tier")
    counts = [spark.read.parquet(f"{out}/{n}").groupBy().count()
              .select(F.lit(n).alias("table_name"), F.col("count").alias("row_count")) for n in DASHBOARD_TABLES]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables
# ---------------------------------------------------------------------------


def run_promo_overview(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_overview(t.sends, t.uses)


def run_promo_time_trend(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_time_trend(t.sends, t.uses)


def run_promo_activity_effect(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_activity_effect(t.activity, t.sends, t.uses)


def run_promo_agent_performance(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_agent_performance(t.agent, t.sends, t.uses)


def run_promo_rfm_fixed(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_rfm_fixed(t.sends, t.uses)


def run_promo_overview_by_tier(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    sends, uses = t.sends, t.uses
    return promo_overview_by_tier(sends, uses, promo_rfm_fixed(sends, uses))


def run_promo_activity_by_tier(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    sends, uses = t.sends, t.uses
    return promo_activity_by_tier(t.activity, sends, uses, promo_rfm_fixed(sends, uses))


def run_promo_agent_by_tier(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    sends, uses = t.sends, t.uses
    return promo_agent_by_tier(t.agent, sends, uses, promo_rfm_fixed(sends, uses))


def run_promo_dashboard_build(spark: SparkSession, base: str) -> DataFrame:
    return build_dashboard(spark, read_promo(spark, base), storage.storage_path(spark, "promo", "dashboard"))
