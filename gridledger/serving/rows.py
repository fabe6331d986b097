"""Build serving table rows from current or point-in-time circuit and DER data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull
from pyspark.sql.types import LongType, StructType

from gridledger.conform.entities import (
    BOOLEAN,
    CIRCUIT,
    CIRCUIT_KEY,
    DOUBLE,
    INSTALLED_DER,
    PLANNED_DER,
    STRING,
    TIMESTAMP,
    Attribute,
)
from gridledger.conform.records import DER_STATUSES, union_der
from gridledger.operators.rollup import (
    ROUNDED_SUM,
    Measure,
    roll_up,
    roll_up_as_of_loads,
)

_circuit = CIRCUIT.schema
_installed = INSTALLED_DER.schema
_planned = PLANNED_DER.schema

FEEDER_SCHEMA = StructType(
    [
        _circuit["circuit_id"],
        _circuit["source_utility"],
        _circuit["voltage_kv"],
        _circuit["max_hosting_capacity_mw"],
        _circuit["min_hosting_capacity_mw"],
        Attribute(
            "has_capacity",
            BOOLEAN,
            "Whether the utility publishes a capacity, be it zero",
        ).field,
        _circuit["hca_refresh_date"],
        _circuit["map_color"],
        _circuit["shape_length"],
        _circuit["segment_count"],
        Attribute(
            "installed_der_count", LongType(), "Installed DER that name the feeder"
        ).field,
        Attribute(
            "installed_capacity_mw",
            DOUBLE,
            "Their ratings added up; null if none has one",
        ).field,
        Attribute(
            "planned_der_count",
            LongType(),
            "Planned DER that name the feeder, whatever their status",
        ).field,
        Attribute(
            "planned_capacity_mw",
            DOUBLE,
            "Their ratings added up; null if none has one",
        ).field,
        Attribute(
            "total_der_count", LongType(), "Installed and planned DER together"
        ).field,
        Attribute(
            "data_loaded_at",
            TIMESTAMP,
            "Stamp of the load that last changed the circuit",
        ).field,
    ]
)

DER_BY_FEEDER_SCHEMA = StructType(
    [
        _installed["circuit_id"],
        _installed["source_utility"],
        _installed["der_id"],
        Attribute("der_status", STRING, "Either installed or planned").field,
        _installed["der_type"],
        _installed["nameplate_rating_mw"],
        _installed["has_valid_circuit_link"],
        _installed["service_address"],
        _planned["planned_in_service_date"],
        _planned["project_status"],
    ]
)

DER_KEY = ["source_utility", "der_status", "der_id"]


def build_der_rows(
    installed_df: DataFrame, planned_df: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per installed or planned DER, with the serving columns plus those in ``keep``."""
    return union_der(installed_df, planned_df).select(
        *DER_BY_FEEDER_SCHEMA.names, *keep
    )


def compute_der_totals(
    der_df: DataFrame, stamps: Sequence[datetime] | None = None
) -> DataFrame:
    """Aggregate installed and planned DER counts and capacity for each circuit referenced by a DER.

    If ``stamps`` is given, ``der_df`` must contain history versions, and totals are computed for each ``load_ts``.
    """
    measure_inputs, measures = {}, {}
    for status in DER_STATUSES:
        count = f"{status}_der_count"
        capacity = f"{status}_capacity_mw"
        has_status = col("der_status") == status
        measure_inputs |= {
            count: has_status.cast("int"),
            capacity: when(has_status, col("nameplate_rating_mw")),
        }
        measures |= {count: Measure(F.sum), capacity: ROUNDED_SUM}
    inputs_df = der_df.filter(col("circuit_id").isNotNull()).withColumns(measure_inputs)
    if stamps is None:
        return roll_up(inputs_df, CIRCUIT_KEY, measures)
    return roll_up_as_of_loads(inputs_df, CIRCUIT_KEY, measures, stamps)


def build_feeder_rows(
    circuit_versions: DataFrame, totals_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join each circuit version to its DER totals. Columns in ``keep`` are extra join keys included in the output.

    The totals are pre-aggregated by ``compute_der_totals``, so a feeder with many DER does not skew the join.
    Feeders without DER get zero counts and null capacities.
    """
    installed_count = zeroifnull("installed_der_count")
    planned_count = zeroifnull("planned_der_count")
    feeders_df = circuit_versions.join(
        totals_df, [*keep, *CIRCUIT_KEY], "left"
    ).withColumns(
        {
            "has_capacity": col(CIRCUIT.capacity).isNotNull(),
            "installed_der_count": installed_count,
            "planned_der_count": planned_count,
            "total_der_count": installed_count + planned_count,
            "data_loaded_at": col("effective_from"),
        }
    )
    return feeders_df.select(*FEEDER_SCHEMA.names, *keep)
