"""Data-quality checks on stored result tables.

Each check yields rows ``(check_id, name, expected, actual, passed)``.  The
checks compare totals with tier splits, keys with their tier sums, ratios of
sums and tier labels with their score bands; comparisons are null-safe and
keys missing on either side count as differences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.plans.promo.base import read_promo, tier_of
from quaystone.plans.promo.dashboard import DASHBOARD_TABLES, build_dashboard
from quaystone.sources import files, storage

TOLERANCE = 0.001


def _row(check_id: str, name: str, expected: Column, actual: Column, passed: Column) -> list[Column]:
    return [F.lit(check_id).alias("check_id"), F.lit(name).alias("name"), expected.cast("string").alias("expected"),
            actual.cast("string").alias("actual"), F.coalesce(passed, F.lit(False)).alias("passed")]


def check_tables_present(spark: SparkSession, folder: str, names: Sequence[str], first_id: int = 1) -> DataFrame:
    """One row per expected table: 'present' when it can be read under ``folder``."""
    rows = []
    for i, name in enumerate(names, start=first_id):
        try:
            spark.read.parquet(f"{folder}/{name}").schema
            actual = "present"
        except Exception:  # an unreadable or missing table is reported as absent
            actual = "absent"
        rows.append((f"TB-{i:02d}", f"table {name} is stored", "present", actual, actual == "present"))
    return spark.createDataFrame(rows, "check_id string, name string, expected string, actual string, passed boolean")


def check_total_reconciles(total: DataFrame, parts: DataFrame, measure: str, check_id: str, name: str) -> DataFrame:
    """The overall total equals the sum over the parts within the tolerance."""
    t = total.agg(F.sum(measure).cast("double").alias("_t"))
    p = parts.agg(F.sum(measure).cast("double").alias("_p"))
    return t.crossJoin(p).select(*_row(check_id, name, F.col("_t"), F.col("_p"),
                                       F.abs(F.col("_t") - F.col("_p")) <= TOLERANCE))


def check_keys_reconcile(total: DataFrame, parts: DataFrame, key: str, measure: str, check_id: str,
                         name: str) -> DataFrame:
    """Number of keys whose total differs from their parts' sum; a key missing on one side differs."""
    t = total.groupBy(key).agg(F.sum(measure).cast("double").alias("_t"))
    p = parts.groupBy(key).agg(F.sum(measure).cast("double").alias("_p"))
    joined = t.join(p, t[key].eqNullSafe(p[key]), "full")
    differing = joined.agg(F.count_if(
        F.col("_t").isNull() | F.col("_p").isNull() | (F.abs(F.col("_t") - F.col("_p")) > TOLERANCE)).alias("_n"))
    return differing.select(*_row(check_id, name, F.lit("0"), F.col("_n"), F.col("_n") == 0))


def check_ratio_reconciles(total: DataFrame, parts: DataFrame, num: str, den: str, check_id: str,
                           name: str) -> DataFrame:
    """``sum(num) / sum(den)`` agrees between the total and the parts within the tolerance."""
    t = total.agg(F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double")).alias("_t"))
    p = parts.agg(F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double")).alias("_p"))
    return t.crossJoin(p).select(*_row(check_id, name, F.round("_t", 6), F.round("_p", 6),
                                       F.abs(F.col("_t") - F.col("_p")) <= TOLERANCE))


def check_band_labels(df: DataFrame, score: str, label: str, band: Column, check_id: str, name: str) -> DataFrame:
    """Rows whose label is not the band of their score, NULLs counting as mismatches."""
    n = df.agg(F.count_if(~F.col(label).eqNullSafe(band) | F.col(score).isNull()).alias("_n"))
    return n.select(*_row(check_id, name, F.lit("0"), F.col("_n"), F.col("_n") == 0))


def promo_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All dashboard checks as one table."""
    def t(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    present = check_tables_present(spark, folder, DASHBOARD_TABLES)
    checks = [
        present,
        check_total_reconciles(t("ads_promo_overview"), t("ads_promo_overview_by_tier"), "total_send_count",
                               "OV-01", "total sends equal the sum over tiers"),
        check_keys_reconcile(t("ads_promo_activity_effect"), t("ads_promo_activity_by_tier"), "activity_id",
                             "send_count", "AC-01", "activity sends equal the sum over tiers"),
        check_ratio_reconciles(t("ads_promo_agent_performance"), t("ads_promo_agent_by_tier"), "use_count",
                               "send_count", "CS-01", "agent conversion agrees with the tier split"),
        check_band_labels(t("ads_promo_rfm"), "RFM_total", "user_level", tier_of("RFM_total"), "RF-01",
                          "tier labels match the RFM score band"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def run_promo_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Builds the dashboard, checks it and stores the report as header CSV."""
    folder = storage.storage_path(spark, "promo", "dashboard")
    build_dashboard(spark, read_promo(spark, base), folder)
    report = promo_quality_report(spark, folder)
    path = storage.storage_path(spark, "promo", "quality_report")
    files.write_text_csv(report, path)
    return spark.read.option("header", "true").schema(
        "check_id string, name string, expected string, actual string, passed boolean").csv(path)
