"""Promotion jobs: tier reconciliation, approximate quintiles and the quality report."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from quaystone.operators.quantiles import approximate_percentiles
from quaystone.plans import quality
from quaystone.plans.promo import dashboard, reports
from quaystone.plans.promo.base import read_promo


def test_tier_splits_sum_to_the_totals(spark, small_dir):
    t = read_promo(spark, small_dir)
    sends, uses = t.sends, t.uses
    rfm = dashboard.promo_rfm_fixed(sends, uses)
    effect = {r.activity_id: (r.send_count, r.use_count) for r in dashboard.promo_activity_effect(t.activity, sends, uses).collect()}
    split = (dashboard.promo_activity_by_tier(t.activity, sends, uses, rfm).groupBy("activity_id")
             .agg(F.sum("send_count").alias("s"), F.sum("use_count").alias("u")).collect())
    assert {r.activity_id: (r.s, r.u) for r in split} == effect
    total = dashboard.promo_overview(sends, uses).first().total_send_count
    assert dashboard.promo_overview_by_tier(sends, uses, rfm).agg(F.sum("total_send_count")).first()[0] == total


def test_approximate_quintiles_follow_their_edges(spark, small_dir):
    t = read_promo(spark, small_dir)
    exact = {r.consumer_id: r for r in reports.promo_rfm_quantile(t.sends, t.uses).collect()}
    approx = {r.consumer_id: r for r in reports.promo_rfm_quantile_approx(t.sends, t.uses).collect()}
    assert exact.keys() == approx.keys()
    for k, a in approx.items():
        e = exact[k]
        assert (a.R, a.F, a.M) == (e.R, e.F, e.M)
        assert a.RFM_total == a.R_score + a.F_score + a.M_score
        assert 1 <= a.R_score <= 5 and 1 <= a.F_score <= 5 and 1 <= a.M_score <= 5


def test_approximate_percentiles_keep_their_rank_bound(spark):
    fractions = [0.2, 0.4, 0.6, 0.8]
    for rows in (1, 7, 833, 300_000):
        values = spark.range(rows).select((F.col("id") * 7919 % 100_003).cast("double").alias("v"), F.lit(None).alias("w"))
        found, nothing = approximate_percentiles(values, ["v", "w"], fractions).first()
        exact = sorted(i * 7919 % 100_003 for i in range(rows))
        assert nothing is None
        for edge, fraction in zip(found, fractions):
            place = fraction * (rows - 1)
            if rows < 8000:
                low = exact[int(place)]
                assert abs(edge - (low + place % 1 * (exact[min(int(place) + 1, rows - 1)] - low))) < 1e-6
            assert bisect_left(exact, edge) - 0.001 * rows - 1 <= place <= bisect_right(exact, edge) + 0.001 * rows


def test_quintiles_of_few_consumers_are_exact(spark, small_dir):
    t = read_promo(spark, small_dir)
    exact, sketched = (sorted(map(tuple, job(t.sends, t.uses).collect()))
                       for job in (reports.promo_rfm_quantile, reports.promo_rfm_quantile_approx))
    assert sketched == exact


def test_quality_report_passes_on_built_dashboard(spark, small_dir):
    report = quality.run_promo_quality_report(spark, small_dir).collect()
    assert len(report) == 12
    assert all(r.passed for r in report), [r for r in report if not r.passed]


def test_quality_checks_fail_on_a_corrupted_table(spark, small_dir):
    t = read_promo(spark, small_dir)
    rfm = dashboard.promo_rfm_fixed(t.sends, t.uses)
    broken = rfm.withColumn("user_level", F.when(F.col("RFM_total") > 12, F.lit("流失用户")).otherwise(F.col("user_level")))
    row = quality.check_band_labels(broken, "RFM_total", "user_level", dashboard.tier_of("RFM_total"), "RF-01", "x").first()
    assert row.passed is False and int(row.actual) > 0
