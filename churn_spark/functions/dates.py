"""Date arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

import os
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    date_sub,
    extract,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    next_day,
    year,
)

from churn_spark.domain import WINDOW_WEEKS

WEEK = timedelta(weeks=1)
AS_OF_ENV_VAR = "CHURN_AS_OF"


def parse_moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise ValueError(
            "The tables' times have no zone, so this one may not have one either"
        )
    return timestamp


def current_time() -> datetime:
    """Return the local time, or ``CHURN_AS_OF`` if set, so all jobs in a scheduled run can share one timestamp."""
    as_of_override = os.environ.get(AS_OF_ENV_VAR)
    return (
        parse_moment(as_of_override)
        if as_of_override
        else datetime.now().replace(microsecond=0)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would interpret the value in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour days from ``start`` to ``end``, truncated toward zero."""
    return extract(lit("DAY"), end - start).cast("long")


def count_active_periods(span_days: Column, period_days: int) -> Column:
    """Return the number of periods in a span of days, rounding partial periods up."""
    return ceil(span_days / period_days)


def week_end(timestamp: Column) -> Column:
    """Return the Sunday ending the Monday-to-Sunday week that contains a date or timestamp."""
    return next_day(date_sub(timestamp.cast("date"), 1), "Sunday")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour; ``date_trunc`` would convert through the session time zone."""
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        F.day(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )


def window_start(as_of: datetime, weeks: int = WINDOW_WEEKS) -> date:
    """Return the inclusive start date of the trailing window."""
    return as_of.date() - weeks * WEEK


def sunday_on_or_after(day: date) -> date:
    return day + timedelta(days=6 - day.weekday())


def sunday_on_or_before(day: date) -> date:
    return day - timedelta(days=day.isoweekday() % 7)


def latest_labelable_cutoff(as_of: datetime) -> date:
    """Return the latest Sunday followed by twelve complete weeks before ``as_of``."""
    last_complete_week = sunday_on_or_before(as_of.date() - timedelta(days=1))
    return last_complete_week - WINDOW_WEEKS * WEEK
