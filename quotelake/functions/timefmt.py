"""Time expressions: epoch buckets, ISO-8601 text, epoch seconds, lookback periods.

Buckets are computed on epoch microseconds, so they do not depend on the
session time zone.  Text formatting assumes a UTC session (see
``quotelake.session.use_utc``).
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Bar widths by unit letter: minutes, hours, days.
_WIDTH_UNITS = {"m": 60, "h": 3600, "d": 86400}

# ISO-8601 date-time text, with optional seconds, fraction and offset (with or without a colon).
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
# The same without numeric offsets: naive text (UTC) or a Z suffix.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?Z?$"
# A plain decimal or exponent number.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def width_micros(interval: str) -> int:
    """Bar width of an interval string such as ``1m``, ``60m``, ``1h`` or ``1d``."""
    m = re.fullmatch(r"(\d+)([mhd])", interval.strip())
    if not m:
        raise ValueError(f"unsupported bar interval {interval!r}; use <n>m, <n>h or <n>d")
    return int(m.group(1)) * _WIDTH_UNITS[m.group(2)] * MICROS_PER_SECOND


def bucket_start(ts: Column, width: int) -> Column:
    """Start of the epoch-aligned bucket of ``width`` microseconds holding ``ts``.

    A time exactly on a boundary starts the later bucket.
    """
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def epoch_seconds(ts: Column) -> Column:
    """The instant as epoch seconds with exactly six decimals."""
    return (F.unix_micros(ts).cast("decimal(16,0)") * F.lit(Decimal("0.000001"))).cast("decimal(16,6)")


def iso_seconds_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` in a UTC session."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def iso_micros_naive(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` without an offset, in a UTC session."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def parse_iso(text: Column, offsets: bool = True) -> Column:
    """Parse ISO-8601 date-time text to an instant; null when it is not one.

    Text without an offset is UTC (in a UTC session).  With ``offsets`` an
    explicit ``+hh:mm``/``-hh:mm`` offset is converted to UTC; without it
    only naive text and a ``Z`` suffix are accepted.
    """
    pattern = ISO_DATETIME_PATTERN if offsets else ISO_UTC_PATTERN
    return F.when(text.rlike(pattern), F.try_to_timestamp(text))


def parse_number(text: Column) -> Column:
    """The text as a decimal(38,9) when it is a plain or exponent number, else null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,9)"))


def epoch_text_to_ts(text: Column) -> Column:
    """Epoch seconds given as number text, rounded to the nearest microsecond."""
    micros = F.round(text.try_cast("decimal(38,9)") * F.lit(MICROS_PER_SECOND), 0)
    return F.when(text.rlike(NUMBER_PATTERN), F.timestamp_micros(micros.try_cast("bigint")))


def lookback_start(as_of: Column, period: Column) -> Column:
    """Start of a lookback ``period`` ending at ``as_of``.

    ``<n>d`` is n times 24 hours, ``<n>h`` hours, ``<n>wk`` weeks, ``<n>mo``
    calendar months (the same day and time, clamped to the month's last day)
    and ``<n>y`` calendar years.  ``ytd`` starts at the first instant of the
    year and ``max`` has no start (null).  Any other text fails the query, as it
    would otherwise drop every bar without a word.
    """
    n = F.regexp_extract(period, r"^(\d+)(d|h|wk|mo|y)$", 1)
    unit = F.regexp_extract(period, r"^(\d+)(d|h|wk|mo|y)$", 2)
    count = F.when(n != "", n.cast("int"))
    zero = F.lit(0)
    return (
        F.when(unit == "d", as_of - F.make_dt_interval(count, zero, zero, zero))
        .when(unit == "h", as_of - F.make_dt_interval(zero, count, zero, zero))
        .when(unit == "wk", as_of - F.make_dt_interval(count * 7, zero, zero, zero))
        .when(unit == "mo", as_of - F.make_ym_interval(zero, count))
        .when(unit == "y", as_of - F.make_ym_interval(count, zero))
        .when(period == "ytd", F.date_trunc("year", as_of))
        .when(period != "max", F.raise_error(F.concat(F.lit("unknown lookback period "), period)).cast("timestamp"))
    )


def in_lookback(bar_ts: Column, as_of: Column, period: Column) -> Column:
    """``as_of - period <= bar_ts < as_of``; ``max`` keeps everything before ``as_of``."""
    start = lookback_start(as_of, period)
    lower = F.when(period == "max", F.lit(True)).otherwise(bar_ts >= start)
    return lower & (bar_ts < as_of)
