"""Helpers for ``yyyyMMdd`` strings and local timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    make_dt_interval,
    month,
    regexp_replace,
    substring,
    trunc,
    when,
    year,
)

_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}), "
_ISO_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def year_period(date: Column) -> Column:
    """Return the first four characters if they are digits, otherwise null."""
    return when(date.rlike(r"\A[0-9]{4}"), substring(date, 1, 4))


def month_period(date: Column) -> Column:
    """Extract ``yyyyMM`` from an eight-digit date; null if invalid. The day is not validated."""
    return when(
        date.rlike(r"\A[0-9]{4}(?:0[1-9]|1[0-2])[0-9]{2}\z"), substring(date, 1, 6)
    )


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy, HH:mm:ss`` timestamp; null if invalid."""
    iso_text = regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1 ")
    return when(iso_text.rlike(_ISO_TIME_PATTERN), iso_text.try_cast("timestamp_ntz"))


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which shifts times in a daylight-saving gap."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp.cast("date"), "month")


def to_year_month(timestamp: Column) -> Column:
    """Return the year and month as a ``yyyyMM`` integer."""
    return year(timestamp) * 100 + month(timestamp)
