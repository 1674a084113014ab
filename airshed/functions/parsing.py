"""Safe casts for raw strings. By default, malformed input returns null instead of failing, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when

from airshed.functions.text import quoted

_NUMBER_PATTERN = (
    r"\A\s*([+-]?(\d+\.?\d*+|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN)\s*\z"
)

# The two source timestamp formats: dd-MM-yyyy HH:mm:ss and yyyy-MM-dd HH:mm:ss.
_DAY_FIRST_TIME_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4} \d\d:\d\d:\d\d\z"
_YEAR_FIRST_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_number(column: str, strict: bool = False) -> Column:
    """Parse a decimal number, ``NaN`` or ``Infinity`` as a double, ignoring surrounding whitespace.

    Spark's cast alone would also accept Java literals such as ``12d`` and ``0x1p3``, and words such as
    ``inf``. Non-hexadecimal strings that start and end with a digit take a fast path that skips the regex.
    With ``strict``, malformed input raises an error instead of returning null.
    """
    text = quoted(column)
    # A colon sorts just after the digits, and before the x of a hexadecimal prefix.
    fast_path = f"{text} >= '0' AND {text} < if({text} < '1', '0:', ':') AND contains('0123456789', substr({text}, -1))"
    number = expr(
        f"CASE WHEN {fast_path} OR {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS double) END"
    )
    if not strict:
        return number
    error_message = concat(lit(f"{column} is not a number: "), col(text))
    return coalesce(number, when(col(text).isNotNull(), raise_error(error_message)))


def to_archive_time(column: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for other formats and invalid dates."""
    text = quoted(column)
    return expr(
        f"CASE WHEN {text} RLIKE r'{_YEAR_FIRST_TIME_PATTERN}' THEN try_cast({text} AS timestamp) END"
    )


def to_feed_time(column: str) -> Column:
    """Parse exactly ``dd-MM-yyyy HH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss``, as the live feed mixes both formats."""
    text = quoted(column)
    year_first = f"substr({text}, 7, 4) || substr({text}, 3, 4) || substr({text}, 1, 2) || substr({text}, 11)"
    day_first = f"CASE WHEN {text} RLIKE r'{_DAY_FIRST_TIME_PATTERN}' THEN try_cast({year_first} AS timestamp) END"
    return coalesce(expr(day_first), to_archive_time(column))
