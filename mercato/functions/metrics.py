"""Small column helpers shared by the models and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar-date difference from start to end (not elapsed 24-hour periods)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def is_delivered(delivered_at: Column | str) -> Column:
    """An order is delivered when it has a delivery time, whatever its status."""
    return _col(delivered_at).isNotNull()


def is_late(delivered_at: Column | str, estimated_at: Column | str) -> Column:
    """Delivered strictly after the estimate, comparing full timestamps; never NULL."""
    return F.coalesce(_col(delivered_at) > _col(estimated_at), F.lit(False))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def money_sum(c: Column | str, precision: int = 38) -> Column:
    """Sum of a decimal(.., 2) column typed as decimal(precision, 2); NULL if nothing summed."""
    return F.sum(_col(c)).cast(T.DecimalType(precision, 2))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, read as wall-clock time.

    Built from the date and time fields, so it never depends on the session
    time zone (a cast to an instant would).  Useful as a numeric sort key.
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), c)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def latest_first(ts: Column | str, *then: Column) -> Column:
    """Sort key for ``min_by``: latest timestamp first, then the given columns ascending."""
    return F.struct(-ntz_micros(ts), *then)
