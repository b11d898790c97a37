"""Promo summaries and reports: shop-day, activity, agent and product measures, quintile RFM,
period overviews, rankings, send detail and redemption reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.functions.columns import round_rate_percent, wall_clock_literal
from quaystone.operators.quantiles import approximate_percentiles, exact_percentiles_by_group
from quaystone.plans.promo.base import PromoTables, clean_agents, cluster_promo, read_promo, tier_of, uses_with_sends
from quaystone.plans.promo.dashboard import NO_PAYMENT_RECENCY, consumer_activity
from quaystone.plans.promo.layers import promo_dim_shop, promo_fact_activity
from quaystone.plans.promo.measures import funnel, tier_funnel, zero, zero_amount

AS_OF_DATE = dt.date(2025, 3, 31)
AS_OF_TIME = dt.datetime(2025, 4, 1, 0, 0, 0)
REDEMPTION_START = dt.datetime(2025, 3, 1, 0, 0, 0)
REDEMPTION_END = dt.datetime(2025, 3, 31, 23, 59, 59)
PERIODS = (("day", 1), ("7days", 7), ("30days", 30))
LATEST_DATE_WINDOWS = (1, 7, 30)
OVERALL_LEVEL = "整体"  # "overall", the label of the all-consumer rows
UNKNOWN_LEVEL = "未知"  # "unknown", a consumer without a tier
REDEEMED = "已核销"  # the send was redeemed
NOT_REDEEMED = "未核销"  # the send was not redeemed
QUINTILE_EDGES = [0.2, 0.4, 0.6, 0.8]
SECONDS_PER_DAY = 86400


def _rate(num: str, den: str, scale: str, on_zero=None):
    """The rate in percent; NULL where it is too large for ``scale``, so that one row cannot stop a report."""
    return round_rate_percent(num, den, on_zero).try_cast(scale)


def _zero_rate(num: str, den: str, scale: str = "decimal(5,2)"):
    return _rate(num, den, scale, F.lit(0).cast(scale))


# ---------------------------------------------------------------------------
# Summaries
# ---------------------------------------------------------------------------


def promo_shop_daily(sends: DataFrame, uses: DataFrame, agent: DataFrame) -> DataFrame:
    """Per date and shop: sends by send date, all and valid uses by pay date, and the use rate.

    A use's shop is its send's agent's shop; unknown agents or sends form a
    NULL-shop group of their own.
    """
    shops = agent.select("customer_service_id", "shop_id")
    s = sends.join(shops, "customer_service_id", "left")
    u = uses_with_sends(uses, s, ["shop_id"])
    m = funnel(
        s.select(F.to_date("send_ts").alias("stat_date"), "shop_id", "actual_promo_amount"),
        u.select(F.to_date("pay_ts").alias("stat_date"), "shop_id", "pay_amount", "is_valid_use"),
        ["stat_date", "shop_id"],
    ).where(F.col("stat_date").isNotNull())
    return m.select(
        "stat_date", "shop_id",
        F.col("send_count").alias("total_send_count"),
        F.col("use_count").alias("total_use_count"),
        "valid_use_count",
        _zero_rate("use_count", "send_count").alias("use_rate"),
    )


def _recent(date_col, as_of: dt.date, days: int):
    """``datediff(as_of, date) <= days``: days + 1 dates, and any later date; NULL is never recent."""
    return F.datediff(F.lit(as_of), date_col) <= days


def promo_activity_summary(activity: DataFrame, sends: DataFrame, uses: DataFrame,
                           as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Every activity with total and 7-day sends and uses and its use rate."""
    u = uses.join(sends.select("send_id", "activity_id"), "send_id", "inner")
    s_rows = sends.select("activity_id", F.lit(1).alias("_s"),
                          F.when(_recent(F.to_date("send_ts"), as_of, 7), 1).otherwise(0).alias("_s7"),
                          F.lit(0).alias("_u"), F.lit(0).alias("_u7"))
    u_rows = u.select("activity_id", F.lit(0).alias("_s"), F.lit(0).alias("_s7"), F.lit(1).alias("_u"),
                      F.when(_recent(F.to_date("pay_ts"), as_of, 7), 1).otherwise(0).alias("_u7"))
    m = s_rows.unionByName(u_rows).groupBy("activity_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("_s", "_s7", "_u", "_u7")])
    out = activity.select("activity_id", "activity_name").join(m, "activity_id", "left")
    return out.select(
        "activity_id", "activity_name",
        zero("_s").cast("long").alias("total_send_count"),
        zero("_u").cast("long").alias("total_use_count"),
        zero("_s7").cast("long").alias("7d_send_count"),
        zero("_u7").cast("long").alias("7d_use_count"),
        _zero_rate("_u", "_s").alias("use_rate"),
    )


def promo_agent_periods(sends: DataFrame, uses: DataFrame, agent: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Per agent who ever sent and per period (day, 7days, 30days): sends, uses and use rate.

    Every send emits one row per period with a 0/1 flag, so an agent gets all
    three periods even when a period is empty, without a cross join.
    """
    periods = F.array(*[F.struct(F.lit(label).alias("p"), F.lit(n).alias("n")) for label, n in PERIODS])
    s = sends.select("customer_service_id", F.to_date("send_ts").alias("_d"), F.explode(periods).alias("_p"))
    u = uses.join(sends.select("send_id", "customer_service_id"), "send_id", "inner").select(
        "customer_service_id", F.to_date("pay_ts").alias("_d"), F.explode(periods).alias("_p"))
    rows = s.select("customer_service_id", F.col("_p.p").alias("stat_period"),
                    F.when(F.datediff(F.lit(as_of), "_d") <= F.col("_p.n"), 1).otherwise(0).alias("_s"),
                    F.lit(0).alias("_u")).unionByName(
        u.where(F.datediff(F.lit(as_of), "_d") <= F.col("_p.n")).select(
            "customer_service_id", F.col("_p.p").alias("stat_period"), F.lit(0).alias("_s"), F.lit(1).alias("_u")))
    m = rows.groupBy("customer_service_id", "stat_period").agg(
        F.sum("_s").cast("long").alias("send_count"), F.sum("_u").cast("long").alias("use_count"))
    names = clean_agents(agent).select("customer_service_id", "cs_name")
    return m.join(names, "customer_service_id", "left").select(
        "customer_service_id", "cs_name", "stat_period", "send_count", "use_count",
        _zero_rate("use_count", "send_count").alias("use_rate"),
    )


def promo_product_summary(sends: DataFrame, uses: DataFrame, product: DataFrame) -> DataFrame:
    """Sends, uses and use rate per (product, SKU) of sends; a NULL SKU is a group of its own."""
    u = uses.join(sends.select("send_id", "product_id", "sku_id"), "send_id", "inner")
    m = funnel(sends.select("product_id", "sku_id", "actual_promo_amount"),
               u.select("product_id", "sku_id", "pay_amount", F.lit(None).cast("boolean").alias("is_valid_use")),
               ["product_id", "sku_id"])
    return m.join(product.select("product_id", "product_name"), "product_id", "left").select(
        "product_id", "product_name", "sku_id",
        F.col("send_count").alias("total_send_count"),
        F.col("use_count").alias("total_use_count"),
        _zero_rate("use_count", "send_count").alias("use_rate"),
    )


# ---------------------------------------------------------------------------
# Quintile RFM
# ---------------------------------------------------------------------------


def _rfm_measures(sends: DataFrame, uses: DataFrame, as_of: dt.datetime) -> DataFrame:
    per = consumer_activity(sends, uses)
    seconds = F.timestamp_diff("SECOND", F.col("last_pay_ts"), wall_clock_literal(as_of))
    r = F.when(F.col("last_pay_ts").isNull(), F.lit(NO_PAYMENT_RECENCY)).otherwise(
        F.floor(seconds / F.lit(SECONDS_PER_DAY)))
    return per.select("consumer_id", r.cast("int").alias("R"), F.col("F").cast("long").alias("F"), "M")


def _score(edges, value, reverse: bool = False):
    below = F.size(F.filter(edges, lambda e: e < value))
    return (F.lit(5) - below if reverse else F.lit(1) + below).cast("int")


def _rfm_from_edges(measures: DataFrame, edges: DataFrame) -> DataFrame:
    # ``edges`` is a single row of three arrays, so the broadcast is bounded.
    scored = measures.crossJoin(F.broadcast(edges)).select(
        "consumer_id", "R", "F", "M",
        _score(F.col("_re"), F.col("R").cast("double"), reverse=True).alias("R_score"),
        _score(F.col("_fe"), F.col("F").cast("double")).alias("F_score"),
        _score(F.col("_me"), F.col("M").cast("double")).alias("M_score"),
    )
    total = (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int")
    return scored.withColumn("RFM_total", total).withColumn("user_level", tier_of("RFM_total"))


def promo_rfm_quantile(sends: DataFrame, uses: DataFrame, as_of: dt.datetime = AS_OF_TIME) -> DataFrame:
    """RFM with quintile scores: edges are the exact 20/40/60/80th percentiles (linear interpolation).

    R counts whole 24-hour periods from the last payment to ``as_of``.  The
    edges come from ``exact_percentiles``, which ranks the distinct values in
    buckets instead of one aggregation buffer, so no task holds every value.
    That reads the measures several times, so they are stored once, one row per
    consumer, in the session's checkpoint folder.
    """
    m = _rfm_measures(sends, uses, as_of).checkpoint()
    long = m.select(F.explode(F.array(*[F.struct(F.lit(c).alias("g"), F.col(c).cast("double").alias("v"))
                                        for c in ("R", "F", "M")])).alias("x")).select("x.*")
    per = exact_percentiles_by_group(long, QUINTILE_EDGES)
    edges = per.agg(*[F.max(F.when(F.col("g") == c, F.col("edges"))).alias(a)
                      for c, a in (("R", "_re"), ("F", "_fe"), ("M", "_me"))])
    return _rfm_from_edges(m, edges)


def promo_rfm_quantile_approx(sends: DataFrame, uses: DataFrame, as_of: dt.datetime = AS_OF_TIME) -> DataFrame:
    """Quintile RFM with edges from quantile sketches, for very many consumers.

    An edge's rank is off by less than 0.1 % of the consumers, and by nothing for a few thousand; R, F and M stay exact.
    """
    m = _rfm_measures(sends, uses, as_of)
    edges = approximate_percentiles(m, ["R", "F", "M"], QUINTILE_EDGES).toDF("_re", "_fe", "_me")
    return _rfm_from_edges(m, edges)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def promo_period_overview(sends: DataFrame, uses: DataFrame, agent: DataFrame, rfm: DataFrame) -> DataFrame:
    """Overall sends, uses and valid uses for the latest 1, 7 and 30 dates, plus one all-time row per tier.

    The dates are those of the shop-day summary (any date with a send or a
    use).  Sends and uses are counted once, per date and tier; this list, whose
    size is the calendar, is then ranked by date and added up for every row.
    """
    u = uses_with_sends(uses, sends, ["consumer_id"])
    counts = ["send_count", "use_count", "valid_use_count"]
    daily = tier_funnel(sends.withColumn("d", F.to_date("send_ts")), u.withColumn("d", F.to_date("pay_ts")), rfm, ["d"])
    rank = F.when(F.col("d").isNotNull(), F.dense_rank().over(Window.orderBy(F.col("d").desc_nulls_last())))

    def row(level, period: int):
        return F.struct(level.alias("user_level"), F.lit(period).alias("period"))

    overall = {n: row(F.lit(OVERALL_LEVEL), n) for n in LATEST_DATE_WINDOWS}
    counted_in = F.array(*[F.when(F.col("_rank") <= n, r) for n, r in overall.items()],
                         F.when(F.col("user_level").isNotNull(), row(F.col("user_level"), 0)))
    parts = daily.withColumn("_rank", rank).select(F.explode(F.array_compact(counted_in)).alias("row"), *counts)
    # The overall rows are there without any date, too.
    always = sends.sparkSession.range(1).select(F.explode(F.array(*overall.values())).alias("row"))
    out = parts.unionByName(always, allowMissingColumns=True).groupBy("row.user_level", "row.period").agg(
        *[F.sum(c).alias(c) for c in counts])
    return out.select(
        "user_level", F.col("period").cast("int").alias("period"),
        zero("send_count").cast("long").alias("send_count"),
        zero("use_count").cast("long").alias("use_count"),
        zero("valid_use_count").cast("long").alias("valid_use_count"),
        _zero_rate("use_count", "send_count").alias("use_rate"),
    )


def promo_activity_rank(activity_summary: DataFrame, fact_activity: DataFrame) -> DataFrame:
    """Activities densely ranked by use rate, highest first (the activity list is a small dimension)."""
    out = activity_summary.join(fact_activity.select("activity_id", F.col("status").alias("activity_status")),
                                "activity_id", "left")
    return out.select(
        "activity_id", "activity_name", "activity_status",
        F.col("total_send_count").alias("send_count"),
        F.col("total_use_count").alias("use_count"),
        "use_rate",
        F.dense_rank().over(Window.orderBy(F.col("use_rate").desc())).cast("int").alias("rank"),
    )


def promo_agent_report(agent_periods: DataFrame, sends: DataFrame, agent: DataFrame) -> DataFrame:
    """The 30-day agent rows with the agent's shop and mean discount over all its sends."""
    mean = sends.groupBy("customer_service_id").agg(
        F.avg(F.col("actual_promo_amount").cast("long")).alias("avg_promo_amount"))
    return (agent_periods.where(F.col("stat_period") == "30days")
            .join(agent.select("customer_service_id", "shop_id"), "customer_service_id", "left")
            .join(mean, "customer_service_id", "left")
            .select("customer_service_id", "cs_name", "shop_id", "send_count", "use_count", "use_rate",
                    "avg_promo_amount"))


def promo_send_detail(sends: DataFrame, uses: DataFrame, agent: DataFrame, rfm: DataFrame) -> DataFrame:
    """One row per send and each of its uses (or alone), with agent name, tier and redemption label."""
    names = clean_agents(agent).select("customer_service_id", "cs_name")
    # Spark splits the partitions of consumers with very many sends only if the join shuffles both sides itself;
    # dealing the tiers by a second column keeps it from reusing the shuffle of their aggregate.
    tiers = rfm.select("consumer_id", "user_level").repartition("consumer_id", "user_level")
    out = (sends.join(uses.select("send_id", "use_id", "pay_ts", "pay_amount"), "send_id", "left")
           .join(names, "customer_service_id", "left")
           .join(tiers, "consumer_id", "left"))
    return out.select(
        "send_id", "use_id", "consumer_id", "customer_service_id", "cs_name", "activity_id",
        F.col("send_ts").alias("send_time"), "actual_promo_amount",
        F.coalesce("user_level", F.lit(UNKNOWN_LEVEL)).alias("user_level"),
        F.col("pay_ts").alias("pay_time"), "pay_amount",
        F.when(F.col("use_id").isNotNull(), F.lit(REDEEMED)).otherwise(F.lit(NOT_REDEEMED)).alias("use_status"),
    )


def promo_daily_redemption(sends: DataFrame, uses: DataFrame, start: dt.datetime = REDEMPTION_START,
                           end: dt.datetime = REDEMPTION_END) -> DataFrame:
    """Send-date cohorts with send time in [start, end]: sends, their uses and the valid-use rate."""
    cohort = sends.where(F.col("send_ts").between(wall_clock_literal(start), wall_clock_literal(end)))
    cohort_u = uses_with_sends(uses, cohort, [], how="inner").withColumn("stat_date", F.to_date("send_ts"))
    m = funnel(cohort.select(F.to_date("send_ts").alias("stat_date"), "actual_promo_amount"),
               cohort_u.select("stat_date", "pay_amount", "is_valid_use"), ["stat_date"])
    return m.where(F.col("send_count") > 0).select(
        "stat_date", "send_count", "use_count",
        _rate("valid_use_count", "send_count", "decimal(7,2)").alias("redemption_rate"))


def promo_activity_redemption(activity: DataFrame, sends: DataFrame, uses: DataFrame) -> DataFrame:
    """Every activity with its sends, their uses and the all-use rate (NULL without sends)."""
    u = uses.join(sends.select("send_id", "activity_id"), "send_id", "inner")
    m = funnel(sends.select("activity_id", "actual_promo_amount"),
               u.select("activity_id", "pay_amount", F.lit(None).cast("boolean").alias("is_valid_use")),
               ["activity_id"])
    out = activity.select("activity_id", "activity_name", "activity_level", "promo_type", "status").join(
        m, "activity_id", "left")
    return out.select(
        "activity_id", "activity_name", "activity_level", "promo_type", "status",
        zero("send_count").cast("long").alias("send_count"),
        zero("use_count").cast("long").alias("use_count"),
        _rate("use_count", "send_count", "decimal(7,2)").alias("redemption_rate"),
    ).orderBy("activity_id")


def promo_agent_leaderboard(agent: DataFrame, sends: DataFrame, uses: DataFrame, product: DataFrame) -> DataFrame:
    """Every agent with shop name, sends, discount total, uses, paid total and valid-use rate."""
    u = uses_with_sends(uses, sends, ["customer_service_id"], how="inner")
    m = funnel(sends.select("customer_service_id", "actual_promo_amount"),
               u.select("customer_service_id", "pay_amount", "is_valid_use"), ["customer_service_id"])
    shops = promo_dim_shop(product).select("shop_id", "shop_name")
    out = agent.select("customer_service_id", "cs_name", "shop_id").join(
        shops, "shop_id", "left").join(m, "customer_service_id", "left")
    return out.select(
        "customer_service_id", "cs_name", "shop_name",
        zero("send_count").cast("long").alias("send_count"),
        F.col("promo_amount").cast("long").alias("send_amount"),
        zero("use_count").cast("long").alias("use_count"),
        F.col("pay_amount").alias("pay_amount"),
        _rate("valid_use_count", "send_count", "decimal(7,2)").alias("redemption_rate"),
    ).orderBy(F.col("redemption_rate").desc_nulls_last(), F.col("pay_amount").desc_nulls_last())


# Usage tiers by valid uses: more than 5, 3 to 5, 1 to 2, none (labels as for consumer tiers).
USAGE_TIER_ORDER = ["高价值用户", "潜力用户", "一般用户", "流失用户"]


def promo_usage_tiers(sends: DataFrame, uses: DataFrame) -> DataFrame:
    """Per agent, product and activity: a usage tier from valid uses, with counts and rates."""
    keys = ["customer_service_id", "product_id", "activity_id"]
    u = uses_with_sends(uses, sends, keys, how="inner")
    m = funnel(sends.select(*keys, "actual_promo_amount"), u.select(*keys, "pay_amount", "is_valid_use"), keys)
    v = F.col("valid_use_count")
    tier = (F.when(v > 5, F.lit(USAGE_TIER_ORDER[0])).when(v >= 3, F.lit(USAGE_TIER_ORDER[1]))
            .when(v >= 1, F.lit(USAGE_TIER_ORDER[2])).otherwise(F.lit(USAGE_TIER_ORDER[3])))
    out = m.where(F.col("send_count") > 0).select(
        *keys, tier.alias("user_tier"), "send_count", "use_count", "valid_use_count",
        _rate("valid_use_count", "send_count", "decimal(7,2)").alias("redemption_rate"),
        F.col("use_count").alias("pay_count"),
    )
    return out


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables
# ---------------------------------------------------------------------------


def run_promo_shop_daily(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_shop_daily(t.sends, t.uses, t.agent)


def run_promo_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_activity_summary(t.activity, t.sends, t.uses)


def run_promo_agent_periods(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_agent_periods(t.sends, t.uses, t.agent)


def run_promo_product_summary(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_product_summary(t.sends, t.uses, t.product)


def run_promo_rfm_quantile(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_rfm_quantile(t.sends, t.uses)


def run_promo_rfm_quantile_approx(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_rfm_quantile_approx(t.sends, t.uses)


def run_promo_period_overview(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    sends, uses = t.sends, t.uses
    return promo_period_overview(sends, uses, t.agent, promo_rfm_quantile(sends, uses))


def _activity_rank(t: PromoTables) -> DataFrame:
    summary = promo_activity_summary(t.activity, t.sends, t.uses)
    return promo_activity_rank(summary, promo_fact_activity(t.activity, promo_dim_shop(t.product)))


def run_promo_activity_rank(spark: SparkSession, base: str) -> DataFrame:
    return _activity_rank(read_promo(spark, base))


def _agent_report(t: PromoTables) -> DataFrame:
    sends = t.sends
    return promo_agent_report(promo_agent_periods(sends, t.uses, t.agent), sends, t.agent)


def run_promo_agent_report(spark: SparkSession, base: str) -> DataFrame:
    return _agent_report(read_promo(spark, base))


def _send_detail(t: PromoTables) -> DataFrame:
    sends, uses = t.sends, t.uses
    return promo_send_detail(sends, uses, t.agent, promo_rfm_quantile(sends, uses))


def run_promo_send_detail(spark: SparkSession, base: str) -> DataFrame:
    return _send_detail(read_promo(spark, base))


def run_promo_daily_redemption(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_daily_redemption(t.sends, t.uses)


def run_promo_activity_redemption(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_activity_redemption(t.activity, t.sends, t.uses)


def run_promo_agent_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_agent_leaderboard(t.agent, t.sends, t.uses, t.product)


def run_promo_usage_tiers(spark: SparkSession, base: str) -> DataFrame:
    t = read_promo(spark, base)
    return promo_usage_tiers(t.sends, t.uses)


def report_tables(t: PromoTables, rfm: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """The serving reports built on the quintile tiers, with their keys."""
    sends, uses = t.sends, t.uses
    return {
        "promo_period_overview": (promo_period_overview(sends, uses, t.agent, rfm), ["user_level", "period"]),
        "promo_activity_rank": (_activity_rank(t), ["activity_id"]),
        "promo_agent_report": (_agent_report(t), ["customer_service_id"]),
        # An unused send has no use id, so this key holds only once every send has been used.
        "promo_send_detail": (promo_send_detail(sends, uses, t.agent, rfm), ["send_id", "use_id"]),
    }


def run_promo_report_export(spark: SparkSession, base: str) -> DataFrame:
    """Publishes the quintile tiers first, then the reports built on the stored tiers."""
    from quaystone.plans import serving

    t = cluster_promo(spark, read_promo(spark, base), "reports")
    tiers = serving.publish_all(spark, {"promo_rfm_quantile": (promo_rfm_quantile(t.sends, t.uses), ["consumer_id"])},
                                "promo")
    rfm = serving.stored(spark, "promo", "promo_rfm_quantile")
    return serving.publish_all(spark, report_tables(t, rfm), "promo").unionByName(tiers)
