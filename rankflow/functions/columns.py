"""Column expressions shared by all operators.

Every rule about how raw text becomes a typed value lives here, so that each
operator applies it the same way:

* counters and ranks arrive as text; integral text such as ``'12.0'`` is the
  integer 12, anything else (``'x'``, ``'12.5'``, blank) is NULL;
* capture times are ISO 8601 with an offset (``Z`` or ``+00:00``), with or
  without a fraction; anything else is NULL;
* a ratio whose denominator is not positive is NULL (never an error, never NaN);
* all dates and windows are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time with a mandatory offset, as written by the collector.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# Integral number, optionally written with a zero fraction ('12', '-3', '12.0').
INTEGRAL_TEXT_PATTERN = r"^-?[0-9]+(\.0+)?$"

SECONDS_PER_HOUR = 3600.0
MICROS_PER_HOUR = 3_600_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: str | Column) -> Column:
    """ISO 8601 text with an offset to a timestamp; NULL when blank or malformed."""
    c = col(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp"))


def integral_long(c: str | Column) -> Column:
    """Text or number to a long: integral values only, everything else NULL."""
    text = F.trim(col(c).cast("string"))
    return F.when(
        text.rlike(INTEGRAL_TEXT_PATTERN),
        F.regexp_extract(text, r"^(-?[0-9]+)", 1).try_cast("long"),
    )


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double (negative if reversed)."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(MICROS_PER_HOUR)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` when the denominator is > 0, else NULL."""
    n, d = col(numerator), col(denominator)
    return F.when(d > 0, n.cast("double") / d.cast("double"))


def share(part: str | Column, whole: str | Column, scale: float = 1.0) -> Column:
    """``part / whole * scale``; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(col(part).cast("double") * F.lit(scale), col(whole).cast("double"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def window_start(ts: str | Column, hours: int = 6) -> Column:
    """Start of the ``hours``-wide UTC window holding ``ts`` (00, 06, 12, 18 for six)."""
    width = hours * 3600
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(ts)) / F.lit(width)) * F.lit(width))


def week_monday(d: str | Column) -> Column:
    """Monday of the ISO week holding date ``d``."""
    return F.date_trunc("week", col(d)).cast("date")


def is_categorized(category: str | Column) -> Column:
    """A real category: not NULL and, trimmed and lower-cased, neither '' nor 'unknown'."""
    c = col(category)
    return c.isNotNull() & ~F.lower(F.trim(c)).isin("", "unknown")


def last_non_null(value: str | Column, order: str | Column) -> Column:
    """Aggregate: ``value`` of the row with the largest ``order`` among rows where it is set."""
    v = col(value)
    return F.max_by(v, F.when(v.isNotNull(), col(order)))


def first_non_null(value: str | Column, order: str | Column) -> Column:
    """Aggregate: ``value`` of the row with the smallest ``order`` among rows where it is set."""
    v = col(value)
    return F.min_by(v, F.when(v.isNotNull(), col(order)))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate Pearson r; NULL (not an error) when either side is constant."""
    x, y = col(x).cast("double"), col(y).cast("double")
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def bround_long(c: str | Column) -> Column:
    """Round half to even to a whole number, as a long."""
    return F.bround(col(c), 0).cast("long")
