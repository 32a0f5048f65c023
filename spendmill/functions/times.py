"""Date, timestamp and duration expressions."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmill.tables import TIMESTAMP

# A plain cast would also accept "2025-6-1" or padded text, so validate the format first.
_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_BILLING_TIME_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def day_text(period: str) -> Column:
    """Return the date prefix of a charge period as a string."""
    return F.substring(period, 1, 10)


def charge_day(period: str = "chargeperiodstart") -> Column:
    """Parse the date prefix of a charge period without time zone conversion; null if invalid."""
    return F.when(F.col(period).rlike(_DATE_PATTERN), day_text(period).try_cast("date"))


def charge_month() -> Column:
    """Return the first day of the month in which a charge starts."""
    return F.trunc(charge_day(), "month")


def parse_billing_time(text: Column) -> Column:
    """Read a real time shaped like 2025-06-01T00:00:00.000Z; anything else is null."""
    return F.when(
        text.rlike(_BILLING_TIME_PATTERN), F.substring(text, 1, 23).try_cast(TIMESTAMP)
    )


def moment(value: datetime | None) -> Column:
    """Build a timezone-naive timestamp literal. `lit` alone would apply the system time zone."""
    return F.lit(value and value.isoformat()).cast(TIMESTAMP)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would convert via the session time zone."""
    return timestamp.cast("date").cast(TIMESTAMP) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`."""
    return (end - start).cast("decimal(20,6)")
