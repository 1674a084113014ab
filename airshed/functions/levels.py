"""Arithmetic on pollutant levels, and time buckets for reporting.

Published means are rounded or compared with a threshold, so they must be deterministic: a floating-point sum
depends on row order and can fall on either side of 80 or of a rounding boundary. Decimal sums would avoid
this, but cost about a microsecond per value. Instead, each level is split into whole units, billionths and
a remainder in units of 1e-18. These parts are integers, which doubles sum exactly in any order up to 2**53.
Beyond that they lose precision rather than overflow. Partial sums can be stored and merged later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_trunc,
    expr,
    floor,
    hour,
    to_date,
    trunc,
    unix_seconds,
    weekday,
    when,
    year,
)

from airshed.functions.text import quoted

_IS_FINITE_SQL = "abs({level}) < double('Infinity')"

# SQL template that replaces non-finite levels with null.
FINITE_LEVEL_SQL = f"if({_IS_FINITE_SQL}, {{level}}, NULL)"

# Partition column for the readings tables.
MONTH_COLUMN = "month_start"

# At 1e6 and above, a double lacks the precision to extract billionths by subtraction. Only those rare levels, and
# levels with more than nine decimal places, fall back to decimal arithmetic.
_LARGE_FRACTION_SQL = "coalesce(try_cast({level} AS decimal(28,12)) - try_cast(rint({level}) AS decimal(16,0)), 0)"
_SMALL_FRACTION_SQL = (
    "cast(cast({level} AS decimal(34,27)) - int(rint({level})) AS decimal(27,27))"
)
_BILLIONTHS_SQL = "rint(1e9 * ({level} - rint({level})))"
_LARGE_BILLIONTHS_SQL = f"round({_LARGE_FRACTION_SQL} * 1000000000)"

# Maps each component of an exact sum to the SQL template for one level's contribution.
SUM_PARTS = {
    "sum_units": f"rint({FINITE_LEVEL_SQL})",
    "sum_billionths": f"""CASE
        WHEN abs({{level}}) < 1e6 THEN {_BILLIONTHS_SQL}
        WHEN {_IS_FINITE_SQL} THEN {_LARGE_BILLIONTHS_SQL} END""",
    "sum_remainder": f"""CASE
        WHEN abs({{level}}) >= 1e6 THEN ({_LARGE_FRACTION_SQL} * 1000000000 - {_LARGE_BILLIONTHS_SQL}) * 1000000000
        WHEN (1e9 * rint({{level}}) + {_BILLIONTHS_SQL}) / 1e9 != {{level}}
        THEN cast({_SMALL_FRACTION_SQL} * 1000000000 - int({_BILLIONTHS_SQL}) AS decimal(19,18)) * 1000000000
        ELSE 0D END""",
    "value_count": f"if({_IS_FINITE_SQL}, 1L, 0L)",
}


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return expr(_IS_FINITE_SQL.format(level=quoted(column)))


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), col(column))


def is_plausible(column: str) -> Column:
    """Check that a concentration is finite and non-negative, which excludes sentinel values such as -999."""
    return expr(f"{quoted(column)} >= 0 AND {quoted(column)} < double('Infinity')")


def exact_sum(column: str = "pollutant_avg") -> list[Column]:
    """Return aggregate expressions that compute ``SUM_PARTS`` for a column, ignoring non-finite values."""
    return [
        expr(f"sum({template.format(level=quoted(column))}) AS {name}")
        for name, template in SUM_PARTS.items()
    ]


def merge_exact_sums() -> list[Column]:
    """Return aggregate expressions that merge partial ``SUM_PARTS`` across rows."""
    return [F.sum(name).alias(name) for name in SUM_PARTS]


def exact_mean() -> Column:
    """Return the double nearest to the decimal mean of a row's ``SUM_PARTS``, or null if there are no values."""
    total = "try_cast(sum_units AS decimal(17,0)) * 1000000000 + try_cast(sum_billionths AS decimal(20,0))"
    remainder = "try_cast(sum_remainder AS decimal(29,9)) * 0.000000001"
    billionths = f"try_divide({total} + {remainder}, value_count)"
    # Multiplying high-precision decimals loses scale, so cast to a narrower decimal first when the mean fits.
    mean_sql = f"double(try_cast({billionths} AS decimal(28,9)) * 0.000000001), double({billionths} * 0.000000001)"
    return expr(
        f"""CASE WHEN sum_remainder = 0 AND abs(sum_units) < 4e6 AND value_count < 4e6
            THEN try_divide(sum_units * 1e9 + sum_billionths, value_count * 1e9)
            ELSE coalesce({mean_sql}, try_divide(sum_units, value_count)) END"""
    )


def round_level(level: Column | str) -> Column:
    """Round a level's decimal representation to two places, with ties away from zero. NaN is preserved."""
    return F.round(level, 2)


def observation_date() -> Column:
    """Return the date of ``observation_time`` as ``date``."""
    return to_date("observation_time").alias("date")


def observation_hour() -> Column:
    """Return ``observation_time`` truncated to the hour as ``hour_start``."""
    return date_trunc("hour", "observation_time").alias("hour_start")


def observation_month() -> Column:
    """Return ``observation_time`` truncated to the first day of the month as ``month_start``."""
    return trunc("observation_time", "month").alias(MONTH_COLUMN)


def observation_year() -> Column:
    """Return the calendar year of ``observation_time`` as ``year``."""
    return year("observation_time").alias("year")


def hour_of_day() -> Column:
    """Return the hour (0-23) of ``observation_time`` as ``hour_of_day``."""
    return hour("observation_time").alias("hour_of_day")


def is_weekend() -> Column:
    """Return whether ``observation_time`` falls on a Saturday or Sunday as ``at_weekend``."""
    return (weekday("observation_time") >= 5).alias("at_weekend")


def epoch_hour(column: str) -> Column:
    """Return whole hours since the Unix epoch, for measuring gaps and defining range-based window frames."""
    return floor(unix_seconds(column) / 3600)


def hour_interval(hours: int) -> Column:
    """Return an interval literal of ``hours`` hours for timestamp arithmetic."""
    return expr(f"INTERVAL {hours:d} HOURS")
