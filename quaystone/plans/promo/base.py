"""Shared inputs of the promotion jobs.

An agent (customer-service staff) *sends* a consumer a time-limited discount
under an activity; the consumer may *use* it.  The raw files repeat whole rows,
so a send is a distinct ``send_id`` and a use a distinct ``use_id``.  Times are
wall-clock text and parse only in the ``yyyy-MM-dd HH:mm:ss`` layout.

Most promo measures are counts and sums per some key of sends and of uses.
Rather than aggregating the two sides separately and full-joining them on
nullable keys, ``funnel`` stacks both sides as tagged rows and groups once:
one shuffle, NULL keys form their own group, and every aggregate combines
map-side, so a consumer or agent holding a third of the rows is pre-aggregated
before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions.columns import keep_name_chars, parse_wall_clock, shift_hours
from quaystone.sources import storage
from quaystone.sources.files import write_clustered_table
from quaystone.sources.tables import read_table

# Consumer tiers, highest first: high value, potential, regular, churned.
TIER_HIGH = "高价值用户"
TIER_POTENTIAL = "潜力用户"
TIER_REGULAR = "一般用户"
TIER_CHURNED = "流失用户"
TIERS = (TIER_HIGH, TIER_POTENTIAL, TIER_REGULAR, TIER_CHURNED)


def distinct_sends(send: DataFrame) -> DataFrame:
    """One row per ``send_id`` with ``send_ts`` parsed and the raw duration kept."""
    return send.dropDuplicates(["send_id"]).withColumn("send_ts", parse_wall_clock("send_time"))


def distinct_uses(use: DataFrame) -> DataFrame:
    """One row per ``use_id`` with ``pay_ts`` parsed."""
    return use.dropDuplicates(["use_id"]).withColumn("pay_ts", parse_wall_clock("pay_time"))


def expire_ts(send_ts: str | Column = "send_ts", duration: str | Column = "valid_duration") -> Column:
    """Send time plus the raw (unclamped) validity in hours; NULL if either is NULL."""
    return shift_hours(send_ts, duration if not isinstance(duration, str) else F.col(duration))


def uses_with_sends(uses: DataFrame, sends: DataFrame, send_cols: list[str], how: str = "left") -> DataFrame:
    """Every use with the chosen columns of its send (NULL for unknown sends) and its validity.

    With ``how="inner"`` uses of sends missing from ``sends`` drop out.

    ``is_valid_use`` is ``pay_ts <= send_ts + valid_duration hours``; NULL when a
    time, the duration or the send is missing.
    """
    wanted = sorted(set(send_cols) | {"send_id", "send_ts", "valid_duration"})
    s = sends.select(*wanted).withColumn("_expire", expire_ts())
    out = uses.join(s, "send_id", how)
    return out.withColumn("is_valid_use", F.col("pay_ts") <= F.col("_expire")).drop("_expire")


def clean_agents(agent: DataFrame) -> DataFrame:
    """Agents with the display name stripped to letters, digits and common CJK characters."""
    return agent.select("customer_service_id", keep_name_chars("cs_name").alias("cs_name"), "shop_id")


def tier_of(total: str | Column) -> Column:
    """Consumer tier from an RFM score total: > 12, > 8, > 5, else churned."""
    t = F.col(total) if isinstance(total, str) else total
    return (
        F.when(t > 12, F.lit(TIER_HIGH))
        .when(t > 8, F.lit(TIER_POTENTIAL))
        .when(t > 5, F.lit(TIER_REGULAR))
        .otherwise(F.lit(TIER_CHURNED))
    )


@dataclass(frozen=True)
class PromoTables:
    """The promo inputs of one load; ``are_distinct`` says that sends and uses are already distinct and parsed."""

    activity: DataFrame
    agent: DataFrame
    product: DataFrame
    send: DataFrame
    use: DataFrame
    are_distinct: bool = False

    @property
    def sends(self) -> DataFrame:
        return self.send if self.are_distinct else distinct_sends(self.send)

    @property
    def uses(self) -> DataFrame:
        return self.use if self.are_distinct else distinct_uses(self.use)


def cluster_promo(spark: SparkSession, t: PromoTables, name: str, buckets: int | None = None) -> PromoTables:
    """Stores distinct sends and uses once, bucketed by ``send_id``, for builds that read them many times.

    A use then meets its send without a shuffle.  Free-text remarks are left out.  ``name`` tells the tables of one
    build from those of others; the number of buckets defaults to that of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = {}
    for kind, df in {"send": t.sends.drop("remark"), "use": t.uses}.items():
        table = f"promo_{name}_{kind}"
        write_clustered_table(df, table, storage.storage_path(spark, "promo", "clustered", table), [], "send_id", buckets)
        stored[kind] = spark.table(table)
    return replace(t, **stored, are_distinct=True)


def read_promo(spark: SparkSession, base: str) -> PromoTables:
    return PromoTables(
        activity=read_table(spark, base, "promo_activity"),
        agent=read_table(spark, base, "promo_agent"),
        product=read_table(spark, base, "promo_product"),
        send=read_table(spark, base, "promo_send"),
        use=read_table(spark, base, "promo_use"),
    )
