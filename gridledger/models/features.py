"""Feature engineering helpers. Every feature is finite on every row, regardless of source data quality."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, ln, when

from gridledger.functions.amounts import is_finite

LOG_LIMIT = 30.0
# All valid ratings, voltages and lengths fall in this range. A single outlier beyond it could skew a linear fit.
PLAUSIBLE_RANGE = (1e-6, 1e9)


def to_indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def one_hot(name: str, values: Iterable[str]) -> list[Column]:
    column = col(name)
    return [to_indicator(column == value) for value in values]


def has_finite_log(amount: Column) -> Column:
    """Return whether the amount has a finite logarithm."""
    return (amount > 0) & is_finite(amount)


def clip_log(log_value: Column) -> Column:
    return greatest(least(log_value, lit(LOG_LIMIT)), lit(-LOG_LIMIT))


def log_or_zero(amount: Column) -> Column:
    return when(has_finite_log(amount), clip_log(ln(amount))).otherwise(0.0)


def log_scale_features(*amounts: Column) -> list[Column]:
    """Return each amount's log and a validity indicator, so the model can fit implausible amounts separately."""
    features = []
    for amount in amounts:
        is_plausible = amount.between(*PLAUSIBLE_RANGE)
        features += [
            when(is_plausible, ln(amount)).otherwise(0.0),
            to_indicator(is_plausible),
        ]
    return features
