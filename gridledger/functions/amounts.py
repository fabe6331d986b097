"""Deterministic sums and differences of doubles, independent of row order.

The last digits of a floating-point sum vary with partitioning. Near a rounding boundary, this would create history
versions and publish changes for unchanged data, so amounts are summed as decimals. The rare amounts outside the
decimal range, including infinity, are accumulated separately as doubles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, struct, when

DECIMALS = 3
EXACT_TYPE = "decimal(27, 15)"
EXACT_LIMIT = 1e12


def to_summand(amount: Column) -> Column:
    """Convert a double to the struct that ``sum_summands`` expects."""
    in_range = F.abs(amount) < EXACT_LIMIT
    return struct(
        when(in_range, amount.try_cast(EXACT_TYPE)).alias("exact"),
        when(~in_range, amount).alias("beyond"),
    )


def negate_summands(summands: Column) -> Column:
    return struct(
        (-summands["exact"]).alias("exact"), (-summands["beyond"]).alias("beyond")
    )


def sum_summands(summands: Column) -> Column:
    """Aggregate summands into a partial sum that can be re-aggregated at a coarser grain."""
    return struct(
        F.sum(summands["exact"]).alias("exact"),
        F.sum(summands["beyond"]).alias("beyond"),
    )


def rounded_total(total: Column) -> Column:
    """Convert a ``sum_summands`` result to a double, rounded half up; null if there were no amounts."""
    exact = F.round(total["exact"], DECIMALS).cast("double")
    return coalesce(
        F.round(total["beyond"] + coalesce(exact, lit(0.0)), DECIMALS), exact
    )


def rounded_sum(amount: Column) -> Column:
    """Aggregate the non-null amounts into a sum, rounded half up; null if there are none."""
    return rounded_total(sum_summands(to_summand(amount)))


def rounded_difference(minuend: Column, subtrahend: Column) -> Column:
    """Return the difference of two amounts, rounded half up; null if either is null."""
    exact = minuend.try_cast(EXACT_TYPE) - subtrahend.try_cast(EXACT_TYPE)
    return coalesce(
        F.round(exact, DECIMALS).cast("double"), F.round(minuend - subtrahend, DECIMALS)
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return one count as a percentage of another, rounded half up to one decimal."""
    return F.round(numerator.cast("decimal(20, 0)") * 100 / denominator, 1).cast(
        "double"
    )


def mw_to_watts(megawatts: Column) -> Column:
    """Convert MW to whole watts, rounded half up; null on 64-bit overflow."""
    return (megawatts.try_cast("decimal(20, 6)") * 1_000_000).try_cast("bigint")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient. The ``/`` operator uses doubles, which cannot represent every 64-bit integer."""
    return call_function("div", dividend, lit(divisor))


def is_finite(amount: Column) -> Column:
    """Check that the amount is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(amount) < math.inf
