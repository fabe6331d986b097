"""Definitions of the six feeds: circuits, installed DER and planned DER from each of the utilities U1 and U2."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

AUDIT_FIELDS = (
    StructField("_rescued_data", StringType()),
    StructField("_source_file", StringType()),
    StructField("_ingested_at", TimestampType()),
    StructField("_batch_id", StringType()),
)
AUDIT_COLUMNS = tuple(field.name for field in AUDIT_FIELDS)

TEXT, NUMBER, DATE = "text", "number", "date"


def raw_schema(business_columns: Iterable[str]) -> StructType:
    """Build a raw table schema: the business columns as strings, followed by the audit columns."""
    return StructType(
        [*(StructField(name, StringType()) for name in business_columns), *AUDIT_FIELDS]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """A recurring source export. Its landing directory and raw table share its name.

    ``kinds`` maps the business columns, in table order, to their logical data types. The first column is the
    record ID. A feed with a ``section`` column has multiple segments per ID.
    """

    name: str
    utility: str
    kinds: Mapping[str, str]
    circuit: str
    capacity: str
    section: str | None = None

    def __repr__(self) -> str:
        return f"Feed({self.name})"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.kinds)

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def key(self) -> tuple[str, ...]:
        return (self.id, self.section) if self.section else (self.id,)

    @property
    def values(self) -> tuple[str, ...]:
        """The non-key business columns."""
        return tuple(name for name in self.columns if name not in self.key)

    @property
    def schema(self) -> StructType:
        return raw_schema(self.columns)

    def label(self) -> Column:
        """Return a literal ``feed`` column that identifies this feed in multi-feed reports."""
        return lit(self.name).alias("feed")

    def source_utility(self) -> Column:
        return lit(self.utility).alias("source_utility")

    def columns_of_kind(self, kind: str) -> tuple[str, ...]:
        return tuple(
            name for name, column_kind in self.kinds.items() if column_kind == kind
        )

    def precedence(
        self, required_columns: Iterable[str] | None = None
    ) -> tuple[str, ...]:
        """Return the ordering columns for deduplication: ingestion time, then the other non-key columns in table order.

        Columns after the last of ``required_columns`` only break ties between rows with identical required values,
        so they are pruned to avoid reading and shuffling them.
        """
        order = (
            "_ingested_at",
            *self.values,
            *(name for name in AUDIT_COLUMNS if name != "_ingested_at"),
        )
        if required_columns is None:
            return order
        return order[
            : 1
            + max(
                (
                    order.index(name)
                    for name in required_columns
                    if name not in self.key
                ),
                default=0,
            )
        ]


RawFeedFrames = Mapping[Feed, DataFrame]


def names_by_feed(mapping: Mapping[Feed, Iterable[str]]) -> Column:
    """Return an array column of the names mapped to each row's ``feed``."""
    return coalesce(
        *(
            when(col("feed") == feed.name, lit(list(names)))
            for feed, names in mapping.items()
        )
    )


# Maps each of U1's per-technology MW columns to its canonical technology name.
TECHNOLOGY_COLUMNS = {
    "solarpv": "SOLAR",
    "energystoragesystem": "STORAGE",
    "wind": "WIND",
    "microturbine": "MICRO_TURBINE",
    "synchronousgenerator": "SYNCHRONOUS_GEN",
    "inductiongenerator": "INDUCTION_GEN",
    "farmwaste": "FARM_WASTE",
    "fuelcell": "FUEL_CELL",
    "combinedheatandpower": "CHP",
    "gasturbine": "NATURAL_GAS",
    "hydro": "HYDRO",
    "internalcombustionengine": "ICE",
    "steamturbine": "STEAM",
    "other": "OTHER",
}

U1_CIRCUITS = Feed(
    "u1_circuits",
    "U1",
    {
        "circuits_phase3_circuit": TEXT,
        "nyhcpv_csv_nsection": TEXT,
        "nyhcpv_csv_fvoltage": NUMBER,
        "nyhcpv_csv_fmaxhc": NUMBER,
        "nyhcpv_csv_fminhc": NUMBER,
        "nyhcpv_csv_fhcadate": DATE,
        "nyhcpv_csv_nmapcolor": TEXT,
        "shape_length": NUMBER,
        "nyhcpv_csv_fnotes": TEXT,
    },
    circuit="circuits_phase3_circuit",
    capacity="nyhcpv_csv_fmaxhc",
    section="nyhcpv_csv_nsection",
)

U2_CIRCUITS = Feed(
    "u2_circuits",
    "U2",
    {
        "master_cdf": TEXT,
        "feeder_voltage": NUMBER,
        "feeder_max_hc": NUMBER,
        "feeder_min_hc": NUMBER,
        "hca_refresh_date": DATE,
        "color": TEXT,
        "feeder_dg_connected_since_refresh": NUMBER,
        "shape_length": NUMBER,
    },
    circuit="master_cdf",
    capacity="feeder_max_hc",
)

U1_INSTALLED = Feed(
    "u1_installed_der",
    "U1",
    {
        "projectid": TEXT,
        "projectcircuitid": TEXT,
        "projecttype": TEXT,
        "nameplaterating": NUMBER,
        **dict.fromkeys(TECHNOLOGY_COLUMNS, NUMBER),
        "hybrid": TEXT,
        "totalchargescesir": NUMBER,
        "totalchargesconstruction": NUMBER,
    },
    circuit="projectcircuitid",
    capacity="nameplaterating",
)

U2_INSTALLED = Feed(
    "u2_installed_der",
    "U2",
    {
        "der_id": TEXT,
        "der_interconnection_location": TEXT,
        "der_type": TEXT,
        "der_nameplate_rating": NUMBER,
        "service_street_address": TEXT,
        "interconnection_cost": NUMBER,
    },
    circuit="der_interconnection_location",
    capacity="der_nameplate_rating",
)

U1_PLANNED = Feed(
    "u1_planned_der",
    "U1",
    {
        "projectid": TEXT,
        "projectcircuitid": TEXT,
        "projecttype": TEXT,
        "nameplaterating": NUMBER,
        "inservicedate": DATE,
        "completiondate": DATE,
        "projectstatus": TEXT,
    },
    circuit="projectcircuitid",
    capacity="nameplaterating",
)

U2_PLANNED = Feed(
    "u2_planned_der",
    "U2",
    {
        "interconnection_queue_request_id": TEXT,
        "der_interconnection_location": TEXT,
        "der_type": TEXT,
        "der_nameplate_rating": NUMBER,
        "inverter_nameplate_rating": NUMBER,
        "planned_installation_date": DATE,
        "der_status": TEXT,
        "der_status_rationale": TEXT,
        "interconnection_queue_position": TEXT,
        "total_mw_for_substation": NUMBER,
    },
    circuit="der_interconnection_location",
    capacity="der_nameplate_rating",
)

UTILITIES = ("U1", "U2")
CIRCUIT_FEEDS = (U1_CIRCUITS, U2_CIRCUITS)
INSTALLED_FEEDS = (U1_INSTALLED, U2_INSTALLED)
PLANNED_FEEDS = (U1_PLANNED, U2_PLANNED)
DER_FEEDS = INSTALLED_FEEDS + PLANNED_FEEDS
FEEDS = CIRCUIT_FEEDS + DER_FEEDS
