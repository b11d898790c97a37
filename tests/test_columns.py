"""Column helpers: strict time parsing, exact half-up rates, clamping and name cleaning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quaystone.functions import columns as C


def test_wall_clock_parses_only_the_exact_layout(spark):
    rows = [("2025-01-05 10:11:12",), ("2025/01/05 10:11:12",), ("2025-01-05T10:11:12",), ("N/A",), ("",),
            (None,), ("2025-02-30 00:00:00",), (" 2025-01-05 10:11:12",)]
    out = [r[0] for r in spark.createDataFrame(rows, "s string").select(C.parse_wall_clock("s")).collect()]
    assert out == [dt.datetime(2025, 1, 5, 10, 11, 12)] + [None] * 7


def test_rates_round_half_up_exactly(spark):
    rows = [(1, 8), (1, 3), (2, 3), (1, 200), (3, 0), (5, None), (7, 7), (1, 400000)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(C.round_rate_percent("n", "d", F.lit(0).cast("decimal(7,2)")).cast("decimal(7,2)")).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("0.50"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("100.00"), Decimal("0.00")]
    means = df.select(C.round_half_up_ratio("n", "d", 2).cast("decimal(9,2)")).collect()
    assert [r[0] for r in means][:3] == [Decimal("0.13"), Decimal("0.33"), Decimal("0.67")]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(0,), (30,), (None,), (12,)], "v int")
    assert [r[0] for r in df.select(C.clamp("v", 1, 24)).collect()] == [1, 24, None, 12]


def test_name_cleaning_keeps_letters_digits_and_common_cjk(spark):
    # Made-up agent names for the test.
    rows = [("Ann_Lee 01!",), ("客服-小王★",), ("Zoë",), (None,), ("___",)]
    out = [r[0] for r in spark.createDataFrame(rows, "s string").select(C.keep_name_chars("s")).collect()]
    assert out == ["AnnLee01", "客服小王", "Zo", None, ""]


def test_epoch_millis_is_zone_free(spark):
    df = spark.createDataFrame([(0,), (1740343095158,)], "ms long")
    out = [r[0] for r in df.select(C.epoch_millis_to_ntz("ms")).collect()]
    assert out == [dt.datetime(1970, 1, 1), dt.datetime(2025, 2, 23, 20, 38, 15, 158000)]


def test_exact_percentiles_equal_sparks_percentile(spark):
    from quaystone.operators.quantiles import exact_percentiles

    # Many ties, one heavy value, and a NULL.
    rows = [(float(v),) for v in [5] * 40 + list(range(100)) + [3.25, 7.5, 7.5]] + [(None,)]
    df = spark.createDataFrame(rows, "x double")
    fr = [0.0, 0.2, 0.4, 0.5, 0.6, 0.8, 1.0]
    want = df.agg(F.percentile("x", fr)).first()[0]
    got = exact_percentiles(df, "x", fr, "e", buckets=7).first().e
    assert [round(a, 9) for a in got] == [round(b, 9) for b in want]
