"""Column expressions shared by every job.

All money stays in exact decimals. Ratios are computed as decimal quotients
with a high scale and then rounded half away from zero, so a mean or a
percentage rounded to a few places is the exactly rounded value of the true
quotient rather than a value rounded twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Booking statuses that the business rules recognise, matched exactly.
COMPLETED = "Completed"
CANCELLED = "Cancelled"
INCOMPLETE = "Incomplete"

# Label used for a missing location, payment method or city.
UNKNOWN = "Unknown"
# Label used for a missing cancellation or stop reason.
NOT_APPLICABLE = "Not Applicable"

HALF = Decimal("0.5")


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def status_is(status: str, column: str | Column = "booking_status") -> Column:
    """Exact, case- and space-sensitive status test. A NULL status gives NULL,
    which filters and ``when`` treat as false; keeping the plain comparison
    lets Spark push a status filter down into the Parquet scan."""
    return col(column) == F.lit(status)


def count_where(predicate: Column) -> Column:
    """Number of rows where the predicate holds (NULL counts as false)."""
    return F.count(F.when(predicate, F.lit(1)))


def blank_to(column: str | Column, label: str) -> Column:
    """NULL or the empty string becomes ``label``; any other text is kept."""
    c = col(column)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(label)).otherwise(c)


def exact_ratio(num: Column, den: Column, num_type: DecimalType, den_type: DecimalType) -> Column:
    """Decimal quotient ``num / den`` at the highest scale Spark allows for the
    given operand types; NULL when ``den`` is 0 or NULL."""
    n = num.cast(num_type)
    d = den.cast(den_type)
    return F.when(d != F.lit(0), n / d)


def ratio_half_up(
    num: Column,
    den: Column,
    scale: int,
    out_type: DecimalType,
    num_type: DecimalType = DecimalType(20, 0),
    den_type: DecimalType = DecimalType(18, 0),
) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    The quotient is taken at scale 18 or more before rounding, which makes the
    rounding exact for every denominator this engine meets in practice."""
    return F.round(exact_ratio(num, den, num_type, den_type), scale).cast(out_type)


def pct_half_up(part: Column, whole: Column, scale: int, out_type: DecimalType) -> Column:
    """``100 * part / whole`` for counts, rounded half up; NULL when whole is 0."""
    return ratio_half_up(part * F.lit(100), whole, scale, out_type)


def mean_half_up(
    total: Column, n: Column, scale: int, out_type: DecimalType, total_type: DecimalType
) -> Column:
    """A mean from its sum and count, rounded half up; NULL when n is 0."""
    return ratio_half_up(total, n, scale, out_type, num_type=total_type)


def month_key(ts: str | Column = "booking_timestamp") -> Column:
    """Calendar month as ``yyyy-MM``; NULL for a NULL timestamp."""
    return F.date_format(col(ts), "yyyy-MM")


def weekday_name(ts: str | Column = "booking_timestamp") -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(col(ts), "EEEE")


def floor_at_zero(x: Column) -> Column:
    """``x`` below zero becomes 0; NULL stays NULL (unlike ``greatest``)."""
    return F.when(x < F.lit(0), F.lit(0)).otherwise(x)
