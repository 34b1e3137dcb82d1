"""Parsing and formatting of numeric values in the school statistics."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts '1d', '0x1p3', 'nan' and 'inf', none of which is valid in the statistics.
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_figure(text: Column) -> Column:
    """Parse a number with a decimal comma or point; null if it is malformed or not finite."""
    value = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def one_decimal(value: Column) -> Column:
    """Format the value to one decimal place, rounding its exact binary value half to even."""
    return F.call_function("format_number", value, F.lit("0.0"))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value between ``low`` and ``high``, preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)
