"""Current and point-in-time aggregation of child rows by parent key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lag, lead, when

from gridledger.functions.amounts import sum_summands, rounded_total, to_summand
from gridledger.functions.records import to_struct
from gridledger.operators.versions import (
    time_ordered_window,
    is_valid_at,
    versions_as_of_loads,
)
from gridledger.runtime.session import cached_expression


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class Measure:
    """A three-step aggregate (prepare, combine, finish), where ``combine`` can also merge its own partial results."""

    combine: Callable[[Column], Column]
    prepare: Callable[[Column], Column] = _identity
    finish: Callable[[Column], Column] = _identity


MAX_MEASURE = Measure(F.max)
MIN_MEASURE = Measure(F.min)
INT_SUM = Measure(F.sum, finish=lambda total: total.cast("int"))
ROUNDED_SUM = Measure(sum_summands, prepare=to_summand, finish=rounded_total)

Measures = Mapping[str, Measure]


def roll_up(
    children: DataFrame, parent_keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Return one row per parent, with each column in ``measures`` aggregated under its original name."""
    if not measures:
        return children.select(*parent_keys).distinct()
    aggregates = (
        _apply_steps(name, spec.prepare, spec.combine, spec.finish)
        for name, spec in measures.items()
    )
    return children.groupBy(*parent_keys).agg(*aggregates)


def roll_up_changes(
    df: DataFrame,
    parent_keys: Sequence[str],
    child_keys: Sequence[str],
    measures: Measures,
    tracked: Sequence[str],
) -> DataFrame:
    """Roll up each parent as of every ``effective_from`` at which a child is added or changes a ``tracked`` column.

    ``df`` has one row per child and ``effective_from``, valid until that child's next row.
    Children with the same validity period are pre-aggregated to avoid repeating each child for every timestamp.
    """
    window = time_ordered_window([*parent_keys, *child_keys])
    values = to_struct(*child_keys, *tracked)
    effective_to = lead("effective_from").over(window)
    is_change = ~lag(values).over(window).eqNullSafe(values)
    return roll_up_periods(
        df.withColumns({"effective_to": effective_to, "is_change": is_change}),
        parent_keys,
        measures,
    )


def roll_up_periods(
    child_periods: DataFrame, parent_keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Roll up the children that are valid at the start of each period flagged ``is_change``."""
    periods = _partial_agg_by_period(
        child_periods, parent_keys, {**measures, "is_change": MAX_MEASURE}
    )
    timestamps = collect_set(when(col("is_change"), col("effective_from"))).over(
        Window.partitionBy(*parent_keys)
    )
    exploded = periods.withColumn("moments", timestamps).withColumn(
        "load_ts", explode("moments")
    )
    totals = _final_agg_by_load(
        exploded.filter(is_valid_at(col("load_ts"))), parent_keys, measures
    )
    return totals.withColumnRenamed("load_ts", "effective_from")


def roll_up_as_of_loads(
    versions: DataFrame,
    parent_keys: Sequence[str],
    measures: Measures,
    timestamps: Sequence[datetime],
) -> DataFrame:
    """Roll up the versions that are valid at each load timestamp, which is returned as ``load_ts``."""
    return _final_agg_by_load(
        versions_as_of_loads(
            _partial_agg_by_period(versions, parent_keys, measures), timestamps
        ),
        parent_keys,
        measures,
    )


def _partial_agg_by_period(
    versions: DataFrame, parent_keys: Sequence[str], measures: Measures
) -> DataFrame:
    partial_measures = {
        name: Measure(spec.combine, prepare=spec.prepare)
        for name, spec in measures.items()
    }
    return roll_up(
        versions, [*parent_keys, "effective_from", "effective_to"], partial_measures
    )


def _final_agg_by_load(
    periods: DataFrame, parent_keys: Sequence[str], measures: Measures
) -> DataFrame:
    final_measures = {
        name: Measure(spec.combine, finish=spec.finish)
        for name, spec in measures.items()
    }
    return roll_up(periods, [*parent_keys, "load_ts"], final_measures)


@cached_expression
def _apply_steps(name: str, *steps: Callable[[Column], Column]) -> Column:
    value = col(name)
    for step in steps:
        value = step(value)
    return value.alias(name)
