"""Calendar period expressions for order dates and timestamps, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "month", "quarter", "year", "all")

MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def order_year() -> Column:
    """Return the ``year`` of the order date."""
    return F.year("order_date").cast("long").alias("year")


def order_month() -> Column:
    """Return the ``month`` of the order date, from 1 to 12."""
    return F.month("order_date").cast("long").alias("month")


def order_month_start() -> Column:
    """Return ``month_start``, the first day of the order date's month."""
    return F.trunc("order_date", "month").alias("month_start")


def period_start(date_col: str, grain: str) -> Column:
    """Truncate a date to the start of its period for one of ``GRAINS``. Return null for 'all'."""
    if grain == "all":
        return F.lit(None).cast("date")
    return F.col(date_col) if grain == "day" else F.trunc(date_col, grain)


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
