"""Missing-value rules for provider measures.

Providers mark a missing measure either with null or with NaN; both count as
missing, and a zero is a value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(c: Column) -> Column:
    """True when the measure holds a value (not null, not NaN)."""
    return c.isNotNull() & ~F.isnan(c)


def finite_or_null(c: Column) -> Column:
    """The value when it is a finite number, else null (NaN and infinities become null)."""
    return F.when(present(c) & (F.abs(c) != F.lit(float("inf"))), c)


def any_present(cols: list[Column]) -> Column:
    """True when at least one of the measures holds a value."""
    return reduce(lambda a, b: a | b, [present(c) for c in cols])
