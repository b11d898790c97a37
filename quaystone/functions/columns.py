"""Column expressions shared by the warehouse jobs.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never call Python per
row.  Rounding is done in integer or decimal arithmetic, never on floats, so
results are exact and repeatable.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock text layout accepted by the loads: yyyy-MM-dd HH:mm:ss.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
OPEN_END_DATE = "9999-12-31"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``.

    Any other layout (slashes, an ISO ``T``, junk, empty text) and impossible
    dates such as February 30 give NULL.  The layout is checked first and the
    cast is the lenient ``try_cast``, so the result does not depend on the
    session time zone or on ANSI mode.
    """
    c = col_of(c)
    return F.when(c.rlike(WALL_CLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def floor_div(a: str | Column, b: str | Column) -> Column:
    """Exact integer division rounding down, for a positive divisor.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the decimal division
    that follows cannot round.
    """
    a = col_of(a).cast("decimal(38,0)")
    b = col_of(b).cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def round_half_up_ratio(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``round half-up(num / den, scale)`` for integers ``num >= 0`` and ``den > 0``.

    Computed as ``floor((2 * 10^scale * num + den) / (2 * den))`` units of
    ``10^-scale`` in exact integer arithmetic; NULL when ``den`` is 0 or NULL.
    """
    n = col_of(num).cast("decimal(38,0)")
    d = col_of(den).cast("decimal(38,0)")
    factor = 10**scale
    units = floor_div(n * F.lit(2 * factor) + d, F.lit(2) * d)
    return F.when(d > 0, units / F.lit(factor))


def round_rate_percent(num: str | Column, den: str | Column, on_zero: Column | None = None) -> Column:
    """``round half-up(num / den * 100, 2)`` for non-negative counts, exactly.

    ``on_zero`` is the value when the denominator is 0 or NULL (NULL if not given).
    """
    value = round_half_up_ratio(col_of(num).cast("decimal(38,0)") * F.lit(100), den, 2)
    if on_zero is not None:
        value = F.when(col_of(den) > 0, value).otherwise(on_zero)
    return value


def fraction(num: str | Column, den: str | Column) -> Column:
    """Plain ``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def clamp(c: str | Column, lo, hi) -> Column:
    """Caps a value into ``[lo, hi]``; NULL stays NULL (unlike ``least``/``greatest``)."""
    c = col_of(c)
    return F.when(c.isNull(), c).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def recode(c: str | Column, mapping: dict, default=None) -> Column:
    """Exact-match value mapping with a default for anything else, NULL included."""
    c = col_of(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def score_at_most(c: str | Column, cuts: Sequence[tuple], otherwise) -> Column:
    """First ``score`` whose bound satisfies ``c <= bound``; ``otherwise`` if none."""
    c = col_of(c)
    expr = None
    for bound, score in cuts:
        expr = F.when(c <= bound, F.lit(score)) if expr is None else expr.when(c <= bound, F.lit(score))
    return expr.otherwise(F.lit(otherwise))


def score_at_least(c: str | Column, cuts: Sequence[tuple], otherwise) -> Column:
    """First ``score`` whose bound satisfies ``c >= bound``; ``otherwise`` if none."""
    c = col_of(c)
    expr = None
    for bound, score in cuts:
        expr = F.when(c >= bound, F.lit(score)) if expr is None else expr.when(c >= bound, F.lit(score))
    return expr.otherwise(F.lit(otherwise))


def keep_name_chars(c: str | Column) -> Column:
    """Keeps ASCII letters, digits and the CJK range U+4E00..U+9FA5; NULL stays NULL."""
    return F.regexp_replace(col_of(c), "[^A-Za-z0-9一-龥]", "")


def date_text(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM-dd")


def time_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.date_format(col_of(c), "yyyy-MM-dd HH:mm:ss")


def epoch_millis_to_ntz(ms: str | Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz`` (no session zone involved)."""
    return F.timestamp_add("MILLISECOND", col_of(ms).cast("long"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def shift_hours(ts: str | Column, hours: str | Column | int) -> Column:
    """Adds a (possibly column-valued) number of hours to a timestamp."""
    h = F.lit(hours) if isinstance(hours, int) else col_of(hours)
    return F.timestamp_add("HOUR", h.cast("long"), col_of(ts))


def wall_clock_literal(value: datetime.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, so neither the process nor the session zone moves it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
