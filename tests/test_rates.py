"""A rate too large for its column is NULL and stops no report."""

from __future__ import annotations

from pyspark.sql import functions as F

from quaystone.plans.promo.reports import _zero_rate


def test_ten_uses_of_one_send(spark):
    rows = spark.createDataFrame([(10, 1), (3, 1), (0, 0)], "uses long, sends long")
    rates = [r[0] for r in rows.select(_zero_rate("uses", "sends").alias("r")).orderBy(F.desc("uses")).collect()]
    assert [None if r is None else float(r) for r in rates] == [None, 300.0, 0.0]
