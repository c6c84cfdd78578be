"""Date and time helpers. Timestamps are naive UTC, regardless of the session time zone.

A month is represented by its first day, which keeps grouping and arithmetic cheap, and is
formatted as a string only for output.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED_MONTH = "NaT"
MISSING_RECENCY_DAYS = 99999
TRAILING_DAYS = 90


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def end_of_day(day: date) -> datetime:
    """Return the timestamp of the last microsecond of `day`."""
    return datetime.combine(day, time.max)


def just_before(moment: datetime) -> datetime:
    """Return the timestamp one microsecond before `moment`."""
    return moment - timedelta(microseconds=1)


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return the month-end dates from the month of `start_date` through that of `end_date`."""
    start_month, end_month = (
        day.year * 12 + day.month for day in (start_date, end_date)
    )
    return [
        date(n // 12, n % 12 + 1, 1) - timedelta(days=1)
        for n in range(start_month, end_month + 1)
    ]


def time_literal(moment: datetime) -> Column:
    """Return `moment` as a `TIMESTAMP_NTZ` literal. `lit` would apply the system time zone."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def month_of(date_col: Column | str) -> Column:
    """Truncate `date_col` to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as `YYYY-MM`. Nulls map to `UNDATED_MONTH` so that totals still reconcile."""
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit(UNDATED_MONTH))


def months_apart(end_month: Column | str, start_month: Column | str) -> Column:
    """Return the number of calendar months between two month-start dates."""
    return F.months_between(end_month, start_month).cast("int")


def days_since(date_col: Column, as_of: Column) -> Column:
    """Return the number of days from `date_col` to `as_of`.

    The result is negative for future dates and `MISSING_RECENCY_DAYS` for nulls.
    """
    return F.coalesce(F.datediff(as_of, date_col), F.lit(MISSING_RECENCY_DAYS)).cast(
        "long"
    )


def is_recent(
    date_col: Column, as_of: Column, lookback_days: int = TRAILING_DAYS
) -> Column:
    """Check that a date is at most `lookback_days` before `as_of`. Future dates count as recent."""
    return date_col >= F.date_sub(as_of, lookback_days)
