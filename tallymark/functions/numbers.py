"""Parsing, rounding and formatting of numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    format_string,
    lit,
    regexp_replace,
    when,
)

MILLION = 1_000_000
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def parse_decimal(text: Column) -> Column:
    """Parse text such as ``-12`` or ``90.5`` as a double; null for ``NaN``, ``1e3`` or ``71%``."""
    # Adding zero normalizes -0.0 to 0.0.
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double") + 0.0)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers using integer arithmetic, rounding down."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers using integer arithmetic, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, rounded half up to six decimal places.

    Integer arithmetic correctly rounds ties such as 41/640, which a double cannot store exactly.
    """
    numerator = numerator.cast("long")
    denominator = denominator.cast("long")
    return floor_div(numerator * (2 * MILLION) + denominator, denominator * 2) / float(
        MILLION
    )


def decimal_text(value: Column) -> Column:
    """Format a double as the shortest plain decimal that round-trips, e.g. ``1.0``, ``0.0005``."""
    text = value.cast("string")
    # 340 decimal places cover the last significant digit of the smallest double.
    fixed_point = regexp_replace(format_string("%.340f", value), r"(?<=[0-9])0+\z", "")
    return when(text.contains("E"), fixed_point).otherwise(text)
