"""Source-to-target column mappings and parsing rules from each feed to the common model.

To add a utility, declare its feeds and add an entry here for each one. Columns that a feed does not map are null in
its records.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from gridledger.functions.parsing import parse_date, parse_number
from gridledger.functions.records import positive_amounts
from gridledger.sources.feeds import (
    TECHNOLOGY_COLUMNS,
    U1_CIRCUITS,
    U1_INSTALLED,
    U1_PLANNED,
    U2_CIRCUITS,
    U2_INSTALLED,
    U2_PLANNED,
)


@dataclass(frozen=True)
class ColumnMapping:
    """Mapping for one target column: ``read`` takes the raw ``columns`` in order and returns a typed column."""

    columns: tuple[str, ...]
    read: Callable[..., Column]


def map_passthrough(column: str) -> ColumnMapping:
    return ColumnMapping((column,), lambda value: value)


def number(column: str) -> ColumnMapping:
    return ColumnMapping((column,), parse_number)


def map_date(column: str) -> ColumnMapping:
    return ColumnMapping((column,), parse_date)


def _technology_mix(*amounts: Column) -> Column:
    # Nearly all values are "0" and would be filtered out anyway, so skip parsing them.
    parsed_amounts = (when(amount != "0", parse_number(amount)) for amount in amounts)
    return positive_amounts(dict(zip(TECHNOLOGY_COLUMNS.values(), parsed_amounts)))


def _total_charges(study: Column, construction: Column) -> Column:
    return coalesce(parse_number(study), lit(0.0)) + coalesce(
        parse_number(construction), lit(0.0)
    )


CONSTANT_ONE = ColumnMapping((), lambda: lit(1))

LINEAGE_SOURCES = {
    "source_file": map_passthrough("_source_file"),
    "load_batch_id": map_passthrough("_batch_id"),
    "_ingested_at": map_passthrough("_ingested_at"),
}

CIRCUIT_SOURCES = {
    U1_CIRCUITS: {
        "voltage_kv": number("nyhcpv_csv_fvoltage"),
        "max_hosting_capacity_mw": number("nyhcpv_csv_fmaxhc"),
        "min_hosting_capacity_mw": number("nyhcpv_csv_fminhc"),
        "hca_refresh_date": map_date("nyhcpv_csv_fhcadate"),
        "map_color": map_passthrough("nyhcpv_csv_nmapcolor"),
        "shape_length": number("shape_length"),
        "segment_count": CONSTANT_ONE,
        "notes": map_passthrough("nyhcpv_csv_fnotes"),
        **LINEAGE_SOURCES,
    },
    U2_CIRCUITS: {
        "voltage_kv": number("feeder_voltage"),
        "max_hosting_capacity_mw": number("feeder_max_hc"),
        "min_hosting_capacity_mw": number("feeder_min_hc"),
        "hca_refresh_date": map_date("hca_refresh_date"),
        "map_color": map_passthrough("color"),
        "dg_connected_since_refresh": number("feeder_dg_connected_since_refresh"),
        "shape_length": number("shape_length"),
        "segment_count": CONSTANT_ONE,
        **LINEAGE_SOURCES,
    },
}

_U1_DER = {
    "circuit_id": map_passthrough("projectcircuitid"),
    "der_type_source": map_passthrough("projecttype"),
    "nameplate_rating_mw": number("nameplaterating"),
    **LINEAGE_SOURCES,
}

_U2_DER = {
    "circuit_id": map_passthrough("der_interconnection_location"),
    "der_type_source": map_passthrough("der_type"),
    "nameplate_rating_mw": number("der_nameplate_rating"),
    **LINEAGE_SOURCES,
}

INSTALLED_SOURCES = {
    U1_INSTALLED: {
        **_U1_DER,
        "technology_mix": ColumnMapping(tuple(TECHNOLOGY_COLUMNS), _technology_mix),
        "interconnection_cost": ColumnMapping(
            ("totalchargescesir", "totalchargesconstruction"), _total_charges
        ),
    },
    U2_INSTALLED: {
        **_U2_DER,
        "service_address": map_passthrough("service_street_address"),
        "interconnection_cost": number("interconnection_cost"),
    },
}

PLANNED_SOURCES = {
    U1_PLANNED: {
        **_U1_DER,
        "planned_in_service_date": map_date("inservicedate"),
        "completion_date": map_date("completiondate"),
        "project_status": map_passthrough("projectstatus"),
    },
    U2_PLANNED: {
        **_U2_DER,
        "inverter_nameplate_mw": number("inverter_nameplate_rating"),
        "planned_in_service_date": map_date("planned_installation_date"),
        "project_status": map_passthrough("der_status"),
        "status_rationale": map_passthrough("der_status_rationale"),
        "queue_position": map_passthrough("interconnection_queue_position"),
        "total_mw_for_substation": number("total_mw_for_substation"),
    },
}
