"""Entity definitions for the common model: each column's type, description and change tracking.

Conforming, table schemas, change detection and content hashes are all derived from these declarations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gridledger.conform.mappings import (
    CIRCUIT_SOURCES,
    INSTALLED_SOURCES,
    PLANNED_SOURCES,
    ColumnMapping,
)
from gridledger.functions.records import content_hash
from gridledger.operators.rollup import (
    MAX_MEASURE,
    MIN_MEASURE,
    ROUNDED_SUM,
    INT_SUM,
    Measure,
)
from gridledger.sources.feeds import Feed

STRING = StringType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()

LINK_FLAG_COLUMN = "has_valid_circuit_link"


@dataclass(frozen=True)
class Attribute:
    """A column of the common model.

    Only a change in a ``tracked`` column creates a new SCD2 version. ``rollup`` defines how values are
    aggregated for segment-level feeds.
    """

    name: str
    type: DataType
    comment: str
    tracked: bool = True
    rollup: Measure = MAX_MEASURE

    @property
    def field(self) -> StructField:
        return StructField(self.name, self.type, metadata={"comment": self.comment})


LINEAGE_ATTRIBUTES = (
    Attribute("source_file", STRING, "File that delivered the row", tracked=False),
    Attribute("load_batch_id", STRING, "Ingest batch of that file", tracked=False),
    Attribute("_ingested_at", TIMESTAMP, "When that file was read", tracked=False),
)

EFFECTIVE_FROM = Attribute(
    "effective_from", TIMESTAMP, "Stamp of the load that opened the version"
)

SCD2_ATTRIBUTES = (
    EFFECTIVE_FROM,
    Attribute(
        "effective_to",
        TIMESTAMP,
        "Stamp of the load that closed the version; null while it is current",
    ),
    Attribute("is_current", BOOLEAN, "Whether the version is still open"),
    Attribute("row_hash", STRING, "SHA-256 digest of the tracked columns"),
)


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type reported by the utilities. Its tables are clustered by the ``layout`` columns."""

    name: str
    key: str
    id: str
    capacity: str
    layout: tuple[str, ...]
    attributes: tuple[Attribute, ...]
    sources: Mapping[Feed, Mapping[str, ColumnMapping]]

    def __repr__(self) -> str:
        return f"Entity({self.name})"

    @property
    def feeds(self) -> tuple[Feed, ...]:
        return tuple(self.sources)

    @property
    def identity(self) -> tuple[str, str]:
        """The columns that form the business key. Conformed rows are partitioned by the first one."""
        return self.id, "source_utility"

    @property
    def is_der(self) -> bool:
        """Whether this is a DER entity, which needs crosswalk type mapping and circuit linking."""
        return self.id == "der_id"

    @property
    def has_lineage(self) -> bool:
        return any(attribute in LINEAGE_ATTRIBUTES for attribute in self.attributes)

    @property
    def tracked(self) -> tuple[str, ...]:
        return tuple(
            attribute.name for attribute in self.attributes if attribute.tracked
        )

    @property
    def schema(self) -> StructType:
        key_attributes = (
            Attribute(
                self.key,
                STRING,
                "Business key: the utility and the id, joined by a bar",
            ),
            Attribute("source_utility", STRING, "Utility that reports the record"),
            Attribute(
                self.id,
                STRING,
                "The utility's own id, which another utility may use too",
            ),
        )
        return StructType(
            [attribute.field for attribute in key_attributes + self.attributes]
        )

    @property
    def history_schema(self) -> StructType:
        return StructType(
            [*self.schema, *(attribute.field for attribute in SCD2_ATTRIBUTES)]
        )

    def label(self) -> Column:
        """Return the entity name as a literal ``entity`` column, for reports that cover multiple entities."""
        return lit(self.name).alias("entity")

    def row_hash(self) -> Column:
        return content_hash(
            attribute.field for attribute in self.attributes if attribute.tracked
        ).alias("row_hash")

    def sources_in(self, feed: Feed) -> dict[Attribute, ColumnMapping]:
        """Return the column mapping for each attribute that ``feed`` provides."""
        return {
            attribute: self.sources[feed][attribute.name]
            for attribute in self.attributes
            if attribute.name in self.sources[feed]
        }

    def with_attribute(
        self, attribute: Attribute, sources: Mapping[Feed, ColumnMapping]
    ) -> Entity:
        """Return a copy of the entity with an additional attribute, mapped from the given feeds."""
        updated_sources = {
            feed: {**self.sources[feed], attribute.name: mapping}
            for feed, mapping in sources.items()
        }
        return replace(
            self,
            attributes=(*self.attributes, attribute),
            sources={**self.sources, **updated_sources},
        )

    def only(self, *names: str) -> Entity:
        """Return a copy of the entity pruned to the named attributes, to reduce the data read and shuffled.

        Its history has a new version whenever one of these attributes changes.
        """
        selected_names = (
            {*names, "der_type_source"} if "der_type" in names else set(names)
        )
        if unknown := selected_names - set(self.schema.names):
            raise ValueError(f"{self.name} has no column {', '.join(sorted(unknown))}")
        return replace(
            self,
            attributes=tuple(
                attribute
                for attribute in self.attributes
                if attribute.name in selected_names
            ),
        )

    def only_tracked(self) -> Entity:
        """Return the minimal projection of the entity that preserves all versions and, for DER, their link flags."""
        return self.only(*self.tracked, *([LINK_FLAG_COLUMN] if self.is_der else []))


CIRCUIT = Entity(
    name="circuit",
    key="circuit_bk",
    id="circuit_id",
    capacity="max_hosting_capacity_mw",
    layout=("circuit_bk",),
    attributes=(
        Attribute("voltage_kv", DOUBLE, "Operating voltage"),
        Attribute("max_hosting_capacity_mw", DOUBLE, "Capacity at the best point"),
        Attribute(
            "min_hosting_capacity_mw",
            DOUBLE,
            "Capacity at the worst point",
            rollup=MIN_MEASURE,
        ),
        Attribute("hca_refresh_date", DATE, "Day of the hosting capacity analysis"),
        Attribute("map_color", STRING, "Colour on the utility's capacity map"),
        Attribute("dg_connected_since_refresh", DOUBLE, "MW added since the analysis"),
        Attribute(
            "shape_length", DOUBLE, "Length of the whole circuit", rollup=ROUNDED_SUM
        ),
        Attribute(
            "segment_count",
            IntegerType(),
            "Rows the circuit is delivered in",
            rollup=INT_SUM,
        ),
        Attribute("notes", STRING, "The utility's remarks"),
        *LINEAGE_ATTRIBUTES,
    ),
    sources=CIRCUIT_SOURCES,
)

_COMMON_DER_ATTRIBUTES = (
    Attribute("circuit_id", STRING, "Circuit the DER names"),
    Attribute(
        LINK_FLAG_COLUMN,
        BOOLEAN,
        "Whether the utility had reported that circuit",
        tracked=False,
    ),
    Attribute("der_type", STRING, "Canonical type, from the crosswalk"),
    Attribute("der_type_source", STRING, "The utility's own type code", tracked=False),
    Attribute("nameplate_rating_mw", DOUBLE, "Rated output"),
)

INSTALLED_DER = Entity(
    name="installed_der",
    key="der_bk",
    id="der_id",
    capacity="nameplate_rating_mw",
    layout=("circuit_id", "der_bk"),
    attributes=(
        *_COMMON_DER_ATTRIBUTES,
        Attribute(
            "technology_mix", MapType(STRING, DOUBLE), "MW by technology", tracked=False
        ),
        Attribute("service_address", STRING, "Street address of the site"),
        Attribute(
            "interconnection_cost",
            DOUBLE,
            "Dollars charged; of U1's two charges a missing one counts as zero",
        ),
        *LINEAGE_ATTRIBUTES,
    ),
    sources=INSTALLED_SOURCES,
)

PLANNED_DER = Entity(
    name="planned_der",
    key="der_bk",
    id="der_id",
    capacity="nameplate_rating_mw",
    layout=("circuit_id", "der_bk"),
    attributes=(
        *_COMMON_DER_ATTRIBUTES,
        Attribute("inverter_nameplate_mw", DOUBLE, "Rated output of the inverter"),
        Attribute("planned_in_service_date", DATE, "Planned start of service"),
        Attribute("completion_date", DATE, "Day the project was finished"),
        Attribute("project_status", STRING, "Stage in the utility's own words"),
        Attribute("status_rationale", STRING, "Why the request is at that stage"),
        Attribute("queue_position", STRING, "Place in the substation's queue"),
        Attribute("total_mw_for_substation", DOUBLE, "MW queued at the substation"),
        *LINEAGE_ATTRIBUTES,
    ),
    sources=PLANNED_SOURCES,
)

DER_ENTITIES = (INSTALLED_DER, PLANNED_DER)
ENTITIES = (CIRCUIT, *DER_ENTITIES)

# For jobs that need every version but not the lineage columns, which are the widest part of a row.
TRACKED_ONLY_DER_ENTITIES = tuple(entity.only_tracked() for entity in DER_ENTITIES)
TRACKED_ONLY_ENTITIES = (CIRCUIT.only_tracked(), *TRACKED_ONLY_DER_ENTITIES)

CIRCUIT_KEY = ["source_utility", "circuit_id"]


def get_entity_for_feed(feed: Feed) -> Entity:
    return next(entity for entity in ENTITIES if feed in entity.feeds)
