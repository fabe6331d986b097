"""Strict parsers for raw strings from utility feeds. Malformed values become null instead of being coerced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    replace,
    substring_index,
    trim,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Accepted number and date formats. A date may be followed by a space and a time.
NUMBER_PATTERN = r"\A\s*-?\d+(\.\d+)?([eE][-+]?\d+)?\s*\z"
YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}([-/])\d{2}\1\d{2}( |\z)"
MONTH_FIRST_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}( |\z)"


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double. A plain cast would also accept ``.5``, ``1d`` and ``NaN``."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a date in ``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``M/d/yyyy`` format; null if the date is invalid.

    Uses a cast because, unlike ``to_date``, it does not depend on time zone or parser settings.
    """
    date_part = replace(substring_index(text, " ", 1), lit("/"), lit("-"))
    reordered = concat_ws(
        "-", substring_index(date_part, "-", -1), substring_index(date_part, "-", 2)
    )
    year_first = when(text.rlike(YEAR_FIRST_PATTERN), date_part).when(
        text.rlike(MONTH_FIRST_PATTERN), reordered
    )
    return year_first.try_cast("date")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a status or flag, since case and surrounding spaces vary between deliveries."""
    return lower(trim(text))
