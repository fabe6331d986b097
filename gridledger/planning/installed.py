"""Installed DER over time: capacity rollforward per feeder and hosting capacity study staleness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from gridledger.conform.entities import CIRCUIT, CIRCUIT_KEY, INSTALLED_DER, Entity
from gridledger.functions.amounts import (
    sum_summands,
    is_finite,
    negate_summands,
    rounded_total,
    to_summand,
)
from gridledger.functions.periods import timestamp_array
from gridledger.operators.versions import time_ordered_window, is_valid_at
from gridledger.planning.capacity import CAPACITY, RATING


def compute_capacity_rollforward(
    der_versions: DataFrame, load_timestamps: Sequence[datetime]
) -> DataFrame:
    """Compute opening, new, moved-in, moved-out, resized and closing capacity per load and circuit.

    Versions are pre-aggregated by circuit, validity period and transfer flags, so only the totals are exploded per load.
    """
    version_window = time_ordered_window(INSTALLED_DER.identity)
    circuit = struct("circuit_id")
    transfer_flags = {
        "came": lag(circuit).over(version_window) != circuit,
        "went": lead(circuit).over(version_window) != circuit,
    }
    rating = to_summand(when(is_finite(col(RATING)), col(RATING)))
    period_totals = (
        der_versions.withColumns(transfer_flags)
        .groupBy(*CIRCUIT_KEY, "effective_from", "effective_to", *transfer_flags)
        .agg(count("*").alias("ders"), sum_summands(rating).alias("mw"))
    )
    load_ts, mw, moved_in, moved_out = map(col, ("load_ts", "mw", "came", "went"))
    starts_at_load = col("effective_from") == load_ts
    ends_at_load = col("effective_to") == load_ts
    is_active = is_valid_at(load_ts)
    amounts = {
        "opening_mw": when(~starts_at_load, mw),
        "new_mw": when(starts_at_load & moved_in.isNull(), mw),
        "moved_in_mw": when(starts_at_load & moved_in, mw),
        "moved_out_mw": when(ends_at_load & moved_out, mw),
        "resized_mw": when(starts_at_load & ~moved_in, mw).when(
            ends_at_load & ~moved_out, negate_summands(mw)
        ),
        "closing_mw": when(is_active, mw),
    }
    return (
        period_totals.withColumn("load_ts", explode(timestamp_array(load_timestamps)))
        .filter(is_active | ends_at_load)
        .groupBy("load_ts", *CIRCUIT_KEY)
        .agg(
            *(_sum_or_zero(amount).alias(name) for name, amount in amounts.items()),
            zeroifnull(F.sum(when(is_active, col("ders")))).alias("closing_count"),
        )
    )


def compute_study_staleness(
    circuit_versions: DataFrame, der_versions: DataFrame, now: datetime
) -> DataFrame:
    """Compute each circuit's study age at ``now`` and total the DER first seen on it after the study was loaded."""
    circuits = _current_with_first_seen(
        CIRCUIT, circuit_versions, "hca_refresh_date", "study_loaded_at"
    )
    der_additions = (
        _current_with_first_seen(INSTALLED_DER, der_versions, "circuit_id", "since")
        .groupBy(*CIRCUIT_KEY, "since")
        .agg(
            count("*").alias("ders"), sum_summands(to_summand(col(RATING))).alias("mw")
        )
    )
    circuit_columns = [
        *CIRCUIT_KEY,
        CAPACITY,
        "hca_refresh_date",
        "dg_connected_since_refresh",
    ]
    study_date = col("hca_refresh_date")
    added_after_study = col("since") > col("study_loaded_at")
    metrics = {
        "study_age_days": datediff(lit(now.astimezone(UTC).date()), study_date),
        "study_loaded_at": col("study_loaded_at"),
        "added_der_count": zeroifnull(F.sum(when(added_after_study, col("ders")))),
        "added_mw": _sum_or_zero(when(added_after_study, col("mw"))),
    }
    study = struct(*(value.alias(name) for name, value in metrics.items()))
    return (
        circuits.join(der_additions, CIRCUIT_KEY, "left")
        .groupBy(*circuit_columns, "study_loaded_at")
        .agg(when(study_date.isNotNull(), study).alias("study"))
        .select(*circuit_columns, "study.*")
    )


def _current_with_first_seen(
    entity: Entity, versions: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Return current versions, with ``output_column`` set to when each key first had its current ``column`` value."""
    first_seen = F.min("effective_from").over(
        Window.partitionBy(*entity.identity, column)
    )
    return versions.withColumn(output_column, first_seen).filter("is_current")


def _sum_or_zero(summands: Column) -> Column:
    return zeroifnull(rounded_total(sum_summands(summands)))
