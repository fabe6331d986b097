"""The crosswalk from each utility's DER type codes to canonical types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from gridledger.operators.frames import create_local_df
from gridledger.operators.latest import latest_per_key
from gridledger.operators.lookup import lookup_join

CROSSWALK_KEY = ["source_utility", "der_type_source"]
CROSSWALK_COLUMNS = [*CROSSWALK_KEY, "der_type_canonical"]
EDIT_SCHEMA = "edit_id bigint, source_utility string, der_type_source string, der_type_canonical string"
FALLBACK_TYPE = "OTHER"

# Each utility's known type codes, mapped to canonical types. Lookups require an exact match.
STANDARD_CODES = {
    "U1": {
        "RESPHOTO": "SOLAR",
        "NRESPHOTO": "SOLAR",
        "SolarPV": "SOLAR",
        "PVESS": "HYBRID",
        "Hybrid": "HYBRID",
        "RESWIND": "WIND",
        "COMWIND": "WIND",
        "FARMWIND": "WIND",
        "Wind": "WIND",
        "EnergyStorageSystem": "STORAGE",
        "CHP": "CHP",
        "CombinedHeatandPower": "CHP",
        "FUELCELL": "FUEL_CELL",
        "FuelCell": "FUEL_CELL",
        "langas": "BIOGAS",
        "FarmWaste": "FARM_WASTE",
        "Hydro": "HYDRO",
        "GasTurbine": "NATURAL_GAS",
        "MicroTurbine": "MICRO_TURBINE",
        "SynchronousGenerator": "SYNCHRONOUS_GEN",
        "InductionGenerator": "INDUCTION_GEN",
        "InternalCombustionEngine": "ICE",
        "SteamTurbine": "STEAM",
        "Other": "OTHER",
    },
    "U2": {
        "Solar": "SOLAR",
        "Wind": "WIND",
        "Hydro": "HYDRO",
        "Battery Add-On": "STORAGE",
        "Natural Gas": "NATURAL_GAS",
        "Steam": "STEAM",
        "Bio Gas": "BIOGAS",
    },
}

STANDARD_ENTRIES = tuple(
    (utility, code, canonical)
    for utility, codes in STANDARD_CODES.items()
    for code, canonical in codes.items()
)
CANONICAL_TYPES = tuple(sorted({canonical for _, _, canonical in STANDARD_ENTRIES}))


def standard_crosswalk(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, CROSSWALK_COLUMNS, STANDARD_ENTRIES)


def join_crosswalk(der: DataFrame, crosswalk: DataFrame | None = None) -> DataFrame:
    """Add ``der_type_canonical``, which is null for codes missing from the crosswalk.

    Defaults to broadcasting the small standard crosswalk. For a custom one, Spark picks the join strategy by size.
    """
    return lookup_join(
        der,
        (
            broadcast(standard_crosswalk(der.sparkSession))
            if crosswalk is None
            else crosswalk
        ),
        CROSSWALK_KEY,
    )


def assign_der_type(der: DataFrame, crosswalk: DataFrame | None = None) -> DataFrame:
    """Set ``der_type`` from the crosswalk; unknown and null codes get the fallback type."""
    der_type = coalesce("der_type_canonical", lit(FALLBACK_TYPE))
    return (
        join_crosswalk(der, crosswalk)
        .withColumn("der_type", der_type)
        .drop("der_type_canonical")
    )


def apply_edits(crosswalk: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert ``edits`` into the crosswalk, using the highest ``edit_id`` per key. A null type deletes the entry."""
    latest_edits = latest_per_key(edits, CROSSWALK_KEY, ["edit_id"]).select(
        *CROSSWALK_COLUMNS
    )
    unchanged_entries = crosswalk.join(latest_edits, CROSSWALK_KEY, "left_anti")
    return unchanged_entries.unionByName(
        latest_edits.filter(col("der_type_canonical").isNotNull())
    )
