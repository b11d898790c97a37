"""Calendar rows spanning the dates of a table.

The calendar is generated from one aggregate row (the first and last date),
so its size is the number of days in the span, whatever the size of the
table it spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_days(df: DataFrame, date: Column) -> DataFrame:
    """One row ``date`` per calendar day from the earliest to the latest non-NULL date in ``df``."""
    span = df.select(date.alias("_d")).agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    return span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
